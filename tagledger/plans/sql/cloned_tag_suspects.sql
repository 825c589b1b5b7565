WITH latest AS (
  SELECT DISTINCT ON (txn_id) * FROM toll_txns
  ORDER BY txn_id, posted_ts DESC, subscription_id DESC NULLS LAST, merchant_id DESC NULLS LAST, kind DESC NULLS LAST, txn_ts DESC NULLS LAST, entry_ts DESC NULLS LAST
), stays AS (
  SELECT * FROM latest
  WHERE kind = 'parking' AND subscription_id IS NOT NULL AND merchant_id IS NOT NULL AND entry_ts < txn_ts
), hits AS (
  SELECT a.subscription_id, a.txn_id, a.merchant_id, min(greatest(a.entry_ts, b.entry_ts)) AS since
  FROM stays a JOIN stays b ON a.subscription_id = b.subscription_id AND a.merchant_id <> b.merchant_id
    AND a.entry_ts < b.txn_ts AND b.entry_ts < a.txn_ts
  GROUP BY ALL
)
SELECT subscription_id, (SELECT count(*) FROM stays s WHERE s.subscription_id = hits.subscription_id) AS stays,
  count(*) AS conflicting_stays, count(DISTINCT merchant_id) AS merchants, min(since) AS first_conflict_ts
FROM hits GROUP BY subscription_id
