WITH months AS (
  SELECT DISTINCT date_trunc('month', txn_ts)::date AS month FROM toll_txns
), closed AS (
  SELECT DISTINCT ON (month, txn_id) month, txn_id, merchant_id, txn_ts, amount
  FROM months JOIN toll_txns ON posted_ts < month + INTERVAL 1 MONTH
  ORDER BY month, txn_id, posted_ts DESC, txn_ts DESC, merchant_id DESC NULLS LAST, amount DESC NULLS LAST
), latest AS (
  SELECT DISTINCT ON (txn_id) * FROM toll_txns
  ORDER BY txn_id, posted_ts DESC, txn_ts DESC, merchant_id DESC NULLS LAST, amount DESC NULLS LAST
), both_states AS (
  SELECT month, merchant_id, 1 AS was, amount AS old, 0 AS is_now, 0 AS new FROM closed
  WHERE date_trunc('month', txn_ts) = month
  UNION ALL
  SELECT date_trunc('month', txn_ts)::date, merchant_id, 0, 0, 1, amount FROM latest
)
SELECT month, merchant_id, sum(was)::bigint, coalesce(sum(old), 0), sum(is_now)::bigint, coalesce(sum(new), 0),
  coalesce(sum(new), 0) - coalesce(sum(old), 0)
FROM both_states GROUP BY month, merchant_id
