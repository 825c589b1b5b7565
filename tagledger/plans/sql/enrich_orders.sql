-- Completed campaign orders before 2024-07-01 with their shipped tags.
SELECT o.order_no, CAST(o.ordered_ts AS DATE) AS order_date,
       CASE WHEN o.campaign LIKE '%OfferLifetime%' THEN o.campaign WHEN o.campaign LIKE '%financing%' THEN o.campaign ELSE 'Tombado' END AS campaign,
       coalesce(ltrim(o.document, '0'), ltrim(replace(replace(o.sales_document, '.', ''), '-', ''), '0')) AS document,
       CAST(CAST(o.amount_cents AS DECIMAL(20, 0)) / CAST(100 AS DECIMAL(3, 0)) AS DECIMAL(22, 2)) AS order_value,
       o.replaced_id,
       CASE WHEN o.tag_price > 0 THEN 0 ELSE 1 END AS is_free,
       s.nfc, o.channel, o.replacement_fee,
       CASE WHEN o.sales_order_id IS NULL THEN NULL ELSE coalesce(CAST(o.is_replacement AS INTEGER), 0) END AS is_replacement,
       CASE WHEN o.origin_id IN (5, 18) THEN o.origin_id END AS origin_id
FROM tag_orders o LEFT JOIN shipment_tags s ON s.order_no = o.order_no
WHERE o.status = 6 AND o.campaign ILIKE '%OfferLifetime%' AND o.ordered_ts < TIMESTAMP '2024-07-01'
