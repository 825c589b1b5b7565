-- Card BIN of each completed order before 2024-07-01: the highest approved token registered by the
-- order date, else the highest stored card of the order's customers on file by the order date.
WITH cd AS (SELECT DISTINCT customer_id, document FROM activations WHERE is_individual AND activated_ts < TIMESTAMP '2024-07-01' AND document IS NOT NULL),
orders AS (
    SELECT DISTINCT order_no, ltrim(document, '0') AS document, CAST(ordered_ts AS DATE) AS order_date
    FROM tag_orders WHERE status = 6 AND ordered_ts < TIMESTAMP '2024-07-01' AND document IS NOT NULL
      AND ltrim(document, '0') IN (SELECT document FROM cd)
),
tok AS (
    SELECT o.order_no, max(t.token_id) AS token_id FROM orders o JOIN card_tokens t
      ON ltrim(t.document, '0') = o.document AND t.result = 'Approved' AND t.created_ts < TIMESTAMP '2024-07-01'
     AND t.created_ts <= CAST(o.order_date AS TIMESTAMP)
    GROUP BY o.order_no
),
tok_bin AS (SELECT DISTINCT tok.order_no, t.bin, 'token' AS source FROM tok JOIN card_tokens t ON t.token_id = tok.token_id),
card AS (
    SELECT o.order_no, max(c.card_id) AS card_id FROM orders o JOIN cd ON cd.document = o.document
      JOIN stored_cards c ON c.customer_id = cd.customer_id AND c.created_ts < TIMESTAMP '2024-07-01'
     AND c.created_ts <= CAST(o.order_date AS TIMESTAMP)
    GROUP BY o.order_no
)
SELECT * FROM tok_bin
UNION ALL
SELECT card.order_no, c.bin, 'card' AS source FROM card JOIN stored_cards c ON c.card_id = card.card_id
WHERE card.order_no NOT IN (SELECT order_no FROM tok_bin)
