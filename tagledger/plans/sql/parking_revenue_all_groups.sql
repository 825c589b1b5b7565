-- Monthly parking revenue for every merchant group and portfolio segment since 2024.
SELECT CAST(date_trunc('month', t.txn_ts) AS DATE) AS month, m.group_id, a.segment,
       count(DISTINCT t.txn_id) AS txn_count,
       sum(t.amount + t.discount) AS gross_value,
       count(DISTINCT a.subscription_id) AS subscription_count
FROM toll_txns t
JOIN merchants m ON m.merchant_id = t.merchant_id
JOIN activations a ON a.subscription_id = t.subscription_id
WHERE t.kind = 'parking' AND t.txn_ts >= TIMESTAMP '2024-01-01' AND t.reference_date >= DATE '2024-01-01'
GROUP BY 1, 2, 3
