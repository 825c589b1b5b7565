-- Distinct parking transactions per merchant group and month.
SELECT m.group_id, CAST(date_trunc('month', t.txn_ts) AS DATE) AS month, count(DISTINCT t.txn_id) AS txn_count
FROM toll_txns t JOIN merchants m ON m.merchant_id = t.merchant_id
WHERE t.kind = 'parking'
GROUP BY 1, 2
