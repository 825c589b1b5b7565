-- Months after April 2024 holding parking transactions of merchant group 30.
SELECT DISTINCT CAST(date_trunc('month', t.txn_ts) AS DATE) AS month
FROM toll_txns t JOIN merchants m ON m.merchant_id = t.merchant_id
WHERE t.kind = 'parking' AND m.group_id = 30
  AND CAST(date_trunc('month', t.txn_ts) AS DATE) > DATE '2024-04-01'
ORDER BY month
