WITH latest AS (
  SELECT DISTINCT ON (txn_id) * FROM toll_txns
  ORDER BY txn_id, posted_ts DESC, subscription_id DESC NULLS LAST, merchant_id DESC NULLS LAST, kind DESC NULLS LAST, txn_ts DESC NULLS LAST, amount DESC NULLS LAST
), passes AS (
  SELECT *, coalesce(txn_ts - lag(txn_ts) OVER (PARTITION BY subscription_id ORDER BY txn_ts, txn_id) > INTERVAL 4 HOUR, true) AS begins
  FROM latest WHERE kind = 'toll' AND subscription_id IS NOT NULL AND merchant_id IS NOT NULL
), numbered AS (
  SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY subscription_id ORDER BY txn_ts, txn_id) AS trip FROM passes
), trips AS (
  SELECT subscription_id, trip, arg_min(merchant_id, (txn_ts, txn_id)) AS origin_id, arg_max(merchant_id, (txn_ts, txn_id)) AS destination_id,
    count(*) AS passes, sum(amount) AS toll
  FROM numbered GROUP BY ALL
)
SELECT origin_id, destination_id, count(*) AS trips, sum(passes) AS passes, count(DISTINCT subscription_id) AS subscriptions, sum(toll) AS toll_total
FROM trips GROUP BY ALL
