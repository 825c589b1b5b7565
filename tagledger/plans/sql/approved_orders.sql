-- Approved campaign orders from 2023-12-01 to the run date 2024-07-01, one row per shipped tag.
SELECT DISTINCT o.order_no, o.campaign, CAST(o.ordered_ts AS DATE) AS order_date, CAST(s.delivered_ts AS DATE) AS delivery_date,
       s.nfc, o.auto_activation, o.channel, o.document,
       CASE WHEN o.payment_method_id = 4 THEN 'Crédito' WHEN o.payment_method_id = 7 THEN 'Débito' ELSE 'Outros' END AS payment_method,
       CASE WHEN o.replaced_id IS NOT NULL OR o.is_replacement IS TRUE THEN 1 ELSE 0 END AS is_replacement,
       CASE WHEN o.amount_cents <> 0 OR o.amount_cents IS NULL OR o.order_total <> 0 THEN 0 ELSE 1 END AS is_free
FROM tag_orders o LEFT JOIN shipment_tags s ON s.order_no = o.order_no
WHERE o.status IN (3, 6) AND o.campaign ILIKE '%OfferLifetime%' AND o.origin_id IN (17, 18, 32, 33, 34, 35)
  AND o.ordered_ts >= TIMESTAMP '2023-12-01' AND o.ordered_ts < TIMESTAMP '2024-07-01'
