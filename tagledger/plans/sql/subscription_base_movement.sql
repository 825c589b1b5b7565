WITH subs AS (
  SELECT DISTINCT subscription_id, plan_name, parent_id, activated_ts AS a,
    CASE WHEN cancelled_ts < DATE '2024-07-01' THEN cancelled_ts END AS c
  FROM activations
  WHERE activated_ts < DATE '2024-07-01' AND (cancelled_ts IS NULL OR cancelled_ts >= activated_ts)
), months AS (
  SELECT plan_name, unnest(generate_series(date_trunc('month', min(a))::timestamp, TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS m
  FROM subs GROUP BY plan_name
)
SELECT plan_name, m::date AS month,
  count(*) FILTER (a < m AND (c IS NULL OR c >= m)) AS opening,
  count(*) FILTER (a >= m AND a < m + INTERVAL 1 MONTH AND parent_id IS NULL) AS new_count,
  count(*) FILTER (a >= m AND a < m + INTERVAL 1 MONTH AND parent_id IS NOT NULL) AS replacement_count,
  count(*) FILTER (c >= m AND c < m + INTERVAL 1 MONTH) AS cancelled_count,
  count(*) FILTER (a < m + INTERVAL 1 MONTH AND (c IS NULL OR c >= m + INTERVAL 1 MONTH)) AS closing
FROM months JOIN subs USING (plan_name) GROUP BY plan_name, m
