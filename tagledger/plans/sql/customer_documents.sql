-- Distinct (customer, document) pairs of individual activations before 2024-07-01.
SELECT DISTINCT customer_id, document FROM activations WHERE is_individual AND activated_ts < TIMESTAMP '2024-07-01'
