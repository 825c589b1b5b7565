-- Billable snapshot rows from 2023-03-01 to D = 2024-06-30 dated on their contract's activation month.
WITH roots AS (
    SELECT subscription_id, CAST(date_trunc('month', activated_ts) AS DATE) AS activation_month
    FROM activations WHERE is_individual AND parent_id IS NULL
)
SELECT s.ref_date, CASE WHEN s.campaign LIKE '%Offer%' THEN 'campaign' ELSE 'Tombados' END AS origin,
       s.document, s.root_id, s.tag_id, s.subscription_id, s.plan_name, s.tag_status, r.activation_month
FROM tag_snapshots s JOIN roots r ON r.subscription_id = s.root_id AND r.activation_month = s.ref_date
WHERE s.billable = 1 AND s.ref_date >= DATE '2023-03-01' AND s.ref_date < DATE '2024-06-30'
