-- Approved gateway tokens before 2024-07-01 linked to customers by zero-stripped document.
WITH cd AS (SELECT DISTINCT customer_id, document FROM activations WHERE is_individual AND activated_ts < TIMESTAMP '2024-07-01')
SELECT cd.customer_id, t.token_id, t.bin, t.payment_method, t.created_ts
FROM card_tokens t JOIN cd ON cd.document = ltrim(t.document, '0')
WHERE t.result = 'Approved' AND t.created_ts < TIMESTAMP '2024-07-01'
