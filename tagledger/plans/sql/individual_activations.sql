-- Individual customers' activations before 2024-07-01, later cancellations blanked.
SELECT subscription_id, parent_id, root_id, customer_id, document, tag_id, nfc, activated_ts,
       CASE WHEN cancelled_ts >= TIMESTAMP '2024-07-01' THEN NULL ELSE cancelled_ts END AS cancelled_ts,
       plan_name, fee
FROM activations WHERE is_individual AND activated_ts < TIMESTAMP '2024-07-01'
