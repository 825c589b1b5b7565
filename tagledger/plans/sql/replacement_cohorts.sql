-- Contracts per activation-month cohort and months-until-replacement bucket (run date 2024-07-01).
WITH roots AS (
    SELECT subscription_id, CAST(date_trunc('month', activated_ts) AS DATE) AS activation_month
    FROM activations WHERE is_individual AND parent_id IS NULL
), entries AS (
    SELECT s.ref_date, s.root_id
    FROM tag_snapshots s JOIN roots r ON r.subscription_id = s.root_id AND r.activation_month = s.ref_date
    WHERE s.billable = 1 AND s.ref_date >= DATE '2023-03-01' AND s.ref_date < DATE '2024-06-30'
), repl AS (
    SELECT root_id, order_date FROM replacement_log WHERE order_date < DATE '2024-07-01'
)
SELECT e.ref_date AS cohort_month,
       coalesce('M' || lpad(CAST((year(r.order_date) - year(e.ref_date)) * 12 + month(r.order_date) - month(e.ref_date) AS VARCHAR), 2, '0'), 'none') AS bucket,
       count(DISTINCT e.root_id) AS contracts, count(DISTINCT r.root_id) AS replaced_contracts
FROM entries e LEFT JOIN repl r ON r.root_id = e.root_id AND CAST(date_trunc('month', r.order_date) AS DATE) > e.ref_date
GROUP BY 1, 2
