-- Daily totals per merchant over the current version of each transaction (ties: largest values of the columns it reads).
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY posted_ts DESC, reference_date DESC NULLS LAST, merchant_id DESC NULLS LAST, subscription_id DESC NULLS LAST, amount DESC NULLS LAST, discount DESC NULLS LAST) AS pick
        FROM toll_txns
    ) WHERE pick = 1
)
SELECT reference_date AS day, merchant_id, count(*) AS txn_count, count(DISTINCT subscription_id) AS subscriptions,
       sum(amount) AS gross, sum(discount) AS discount_total
FROM cur GROUP BY 1, 2
