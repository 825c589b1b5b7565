-- Billable tag snapshot of July 2024: one row per tag, the latest raw order date (NULL first),
-- remaining ties broken by the other columns, largest first.
WITH rows AS (
    SELECT ref_year, ref_month,
           CASE WHEN campaign ILIKE '%Offer%' THEN campaign ELSE 'Tombados' END AS campaign,
           bin, tag_id,
           order_date AS raw_order_date,
           CASE WHEN order_date < DATE '2021-10-01' THEN DATE '2021-10-01' ELSE order_date END AS order_date,
           offer_activation_date AS activation_date,
           plan_name, tag_status,
           CASE WHEN last_txn_date < offer_activation_date THEN offer_activation_date ELSE last_txn_date END AS last_txn_date,
           channel, remuneration, document
    FROM tag_snapshots
    WHERE billable = 1 AND ref_year = 2024 AND ref_month = 7
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY tag_id
        ORDER BY raw_order_date IS NULL DESC, raw_order_date DESC,
                 ref_year DESC NULLS LAST, ref_month DESC NULLS LAST, campaign DESC NULLS LAST,
                 bin DESC NULLS LAST, order_date DESC NULLS LAST, activation_date DESC NULLS LAST,
                 plan_name DESC NULLS LAST, tag_status DESC NULLS LAST, last_txn_date DESC NULLS LAST,
                 channel DESC NULLS LAST, remuneration DESC NULLS LAST, document DESC NULLS LAST) AS pick
    FROM rows
)
SELECT ref_year, ref_month, campaign, bin, tag_id, order_date, activation_date, plan_name,
       tag_status, last_txn_date, channel, remuneration, document, 1 AS rn
FROM ranked WHERE pick = 1
