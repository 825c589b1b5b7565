-- First activation (lowest id) of each shipped tag on or after the order date, with its parent.
WITH pairs AS (
    SELECT DISTINCT o.order_no, CAST(o.ordered_ts AS DATE) AS order_date, s.nfc
    FROM tag_orders o JOIN shipment_tags s ON s.order_no = o.order_no WHERE s.nfc IS NOT NULL
)
SELECT p.order_no, p.nfc,
       (SELECT a.subscription_id FROM activations a WHERE upper(a.nfc) = upper(p.nfc) AND a.activated_ts >= CAST(p.order_date AS TIMESTAMP)
        ORDER BY a.subscription_id LIMIT 1) AS subscription_id,
       (SELECT a.parent_id FROM activations a WHERE upper(a.nfc) = upper(p.nfc) AND a.activated_ts >= CAST(p.order_date AS TIMESTAMP)
        ORDER BY a.subscription_id, a.parent_id NULLS FIRST LIMIT 1) AS parent_id
FROM pairs p
