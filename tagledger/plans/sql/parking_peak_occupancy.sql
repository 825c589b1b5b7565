WITH latest AS (
  SELECT DISTINCT ON (txn_id) * FROM toll_txns
  ORDER BY txn_id, posted_ts DESC, merchant_id DESC NULLS LAST, kind DESC NULLS LAST, txn_ts DESC NULLS LAST, entry_ts DESC NULLS LAST
), stays AS (
  SELECT merchant_id, entry_ts, txn_ts FROM latest WHERE kind = 'parking' AND merchant_id IS NOT NULL AND entry_ts < txn_ts
), days AS (
  SELECT *, CAST(unnest(range(date_trunc('day', entry_ts), txn_ts, INTERVAL 1 DAY)) AS DATE) AS day FROM stays
), moments AS (
  SELECT DISTINCT merchant_id, day, greatest(entry_ts, CAST(day AS TIMESTAMP)) AS moment FROM days
), counted AS (
  SELECT merchant_id, day, moment, count(*) AS parked FROM moments m JOIN days d USING (merchant_id, day) WHERE d.entry_ts <= moment AND moment < d.txn_ts GROUP BY ALL
)
SELECT merchant_id, day, (SELECT count(*) FROM stays s WHERE s.merchant_id = c.merchant_id AND CAST(s.entry_ts AS DATE) = c.day) AS arrivals,
  max(parked) AS peak, arg_min(moment, (-parked, moment)) AS peak_ts
FROM counted c GROUP BY merchant_id, day
