-- Numbered order extract for the run date 2024-07-01: one row per order, earliest activation
-- (NULL last, further ties: smallest values first), numbered by order number.
WITH approved AS (
    SELECT DISTINCT o.order_no, o.campaign, CAST(o.ordered_ts AS DATE) AS order_date, CAST(s.delivered_ts AS DATE) AS delivery_date,
           s.nfc, o.auto_activation, o.channel, o.document,
           CASE WHEN o.payment_method_id = 4 THEN 'Crédito' WHEN o.payment_method_id = 7 THEN 'Débito' ELSE 'Outros' END AS payment_method,
           CASE WHEN o.replaced_id IS NOT NULL OR o.is_replacement IS TRUE THEN 1 ELSE 0 END AS is_replacement,
           CASE WHEN o.amount_cents <> 0 OR o.amount_cents IS NULL OR o.order_total <> 0 THEN 0 ELSE 1 END AS is_free
    FROM tag_orders o LEFT JOIN shipment_tags s ON s.order_no = o.order_no
    WHERE o.status IN (3, 6) AND o.campaign ILIKE '%OfferLifetime%' AND o.origin_id IN (17, 18, 32, 33, 34, 35)
      AND o.ordered_ts >= TIMESTAMP '2023-12-01' AND o.ordered_ts < TIMESTAMP '2024-07-01'
), latest AS (
    SELECT upper(nfc) AS nfc_key, CAST(activated_ts AS DATE) AS activation_date FROM (
        SELECT *, row_number() OVER (PARTITION BY tag_id ORDER BY activated_ts DESC, nfc DESC NULLS LAST) AS pick
        FROM activations WHERE activated_ts < TIMESTAMP '2024-07-01') WHERE pick = 1
), attached AS (
    SELECT DISTINCT a.*, l.activation_date FROM approved a LEFT JOIN latest l ON l.nfc_key = upper(a.nfc)
), one AS (
    SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY activation_date ASC NULLS LAST,
        campaign NULLS FIRST, order_date NULLS FIRST, delivery_date NULLS FIRST, nfc NULLS FIRST,
        auto_activation NULLS FIRST, channel NULLS FIRST, document NULLS FIRST, payment_method NULLS FIRST,
        is_replacement NULLS FIRST, is_free NULLS FIRST) AS pick
    FROM attached
)
SELECT CAST(row_number() OVER (ORDER BY order_no) AS BIGINT) AS row_no, order_no, campaign, order_date, delivery_date,
       activation_date, channel, document, payment_method, auto_activation,
       is_replacement = 1 AS is_replacement, is_replacement = 1 AS free_shipping
FROM one WHERE pick = 1
