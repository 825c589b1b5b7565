WITH latest AS (
  SELECT DISTINCT ON (txn_id) * FROM toll_txns
  ORDER BY txn_id, posted_ts DESC, subscription_id DESC NULLS LAST, txn_ts DESC NULLS LAST, amount DESC NULLS LAST, discount DESC NULLS LAST
), judged AS (
  SELECT t.*, CASE WHEN a.subscription_id IS NULL THEN 'unknown_tag' WHEN t.txn_ts < a.activated_ts THEN 'before_activation'
    WHEN t.txn_ts >= a.cancelled_ts THEN 'after_cancellation' END AS reason
  FROM latest t LEFT JOIN (SELECT DISTINCT subscription_id, activated_ts, cancelled_ts FROM activations) a USING (subscription_id)
  WHERE t.subscription_id IS NOT NULL
)
SELECT subscription_id, reason, count(*) AS txn_count, sum(amount - coalesce(discount, 0)) AS charged, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
