-- Saved verdicts after the one-free-replacement-per-12-months rule, priced (fee 8, demoted rows 0).
SELECT ref_year, ref_month, order_no, order_date, root_id, reason,
       CAST(CASE WHEN reason = 'ok' THEN 8 WHEN stored = 'ok' THEN 0 END AS INTEGER) AS sponsor_amount
FROM (
SELECT s.ref_year, s.ref_month, s.order_no, s.order_date, s.root_id,
       CASE WHEN s.reason = 'ok' AND EXISTS (
            SELECT 1 FROM replacement_log s2 WHERE s2.reason = 'ok' AND s2.root_id = s.root_id
              AND s2.order_no < s.order_no AND s2.order_date >= s.order_date - INTERVAL 12 MONTH)
            THEN 'repeat_free' ELSE s.reason END AS reason, s.reason AS stored
FROM replacement_log s)
