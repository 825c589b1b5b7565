-- Monthly usage per subscription over the current version of each transaction (ties: largest values of the columns it reads).
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY posted_ts DESC, subscription_id DESC NULLS LAST, txn_ts DESC NULLS LAST, kind DESC NULLS LAST, amount DESC NULLS LAST, discount DESC NULLS LAST) AS pick
        FROM toll_txns
    ) WHERE pick = 1
)
SELECT subscription_id, CAST(date_trunc('month', txn_ts) AS DATE) AS month, count(*) AS txn_count,
       count(*) FILTER (WHERE kind = 'toll') AS toll_count,
       count(*) FILTER (WHERE kind = 'parking') AS parking_count,
       count(*) FILTER (WHERE kind = 'fuel') AS fuel_count,
       sum(CASE WHEN amount IS NOT NULL THEN amount - coalesce(discount, 0) END) AS spend
FROM cur GROUP BY 1, 2
