-- Replacement orders and the sponsor's total per billing month and verdict, after the 12-month rule.
WITH priced AS (
SELECT ref_year, ref_month, order_no, order_date, root_id, reason,
       CAST(CASE reason WHEN 'ok' THEN 8 WHEN 'repeat_free' THEN 0 END AS INTEGER) AS sponsor_amount
FROM (
SELECT s.ref_year, s.ref_month, s.order_no, s.order_date, s.root_id,
       CASE WHEN s.reason = 'ok' AND EXISTS (
            SELECT 1 FROM replacement_log s2 WHERE s2.reason = 'ok' AND s2.root_id = s.root_id
              AND s2.order_no < s.order_no AND s2.order_date >= s.order_date - INTERVAL 12 MONTH)
            THEN 'repeat_free' ELSE s.reason END AS reason
FROM replacement_log s)
)
SELECT ref_year, ref_month, reason, count(*) AS row_count, count(DISTINCT order_no) AS orders,
       CAST(sum(sponsor_amount) AS BIGINT) AS sponsor_total
FROM priced GROUP BY 1, 2, 3
