-- Monthly parking revenue of the Centro Park group, retail portfolio, outside "car easy" plans,
-- split by the hidden ticket price amount + discount.
SELECT month, txn_count, gross_value, subscription_count, group_name, trade_name, segment, subsegment
FROM (
    SELECT CAST(date_trunc('month', t.txn_ts) AS DATE) AS month,
           count(DISTINCT t.txn_id) AS txn_count,
           sum(t.amount + t.discount) AS gross_value,
           count(DISTINCT a.subscription_id) AS subscription_count,
           m.group_name, m.trade_name, a.segment, a.subsegment, t.amount + t.discount AS ticket
    FROM toll_txns t
    JOIN merchants m ON m.merchant_id = t.merchant_id
    JOIN activations a ON a.subscription_id = t.subscription_id
    WHERE t.kind = 'parking' AND t.txn_ts >= TIMESTAMP '2024-01-01' AND t.reference_date >= DATE '2024-01-01'
      AND upper(m.group_name) = 'CENTRO PARK GROUP' AND upper(a.segment) = 'RETAIL'
      AND NOT (a.subsegment ILIKE 'CAR%EASY')
    GROUP BY 1, m.group_name, m.trade_name, a.segment, a.subsegment, t.amount + t.discount
)
