WITH latest AS (
  SELECT DISTINCT ON (txn_id) * FROM toll_txns
  ORDER BY txn_id, posted_ts DESC, subscription_id DESC NULLS LAST, merchant_id DESC NULLS LAST, kind DESC NULLS LAST, txn_ts DESC NULLS LAST, amount DESC NULLS LAST, discount DESC NULLS LAST
), members AS (
  SELECT DISTINCT partner_id, subscription_id FROM partner_contracts JOIN contract_activations USING (contract_id)
  WHERE partner_id IS NOT NULL
)
SELECT partner_id, date_trunc('month', txn_ts)::date AS month, group_id,
  count(DISTINCT subscription_id) AS members, count(*) AS txn_count, sum(amount + discount) AS gross_value
FROM latest JOIN members USING (subscription_id) LEFT JOIN merchants USING (merchant_id)
WHERE kind = 'parking'
GROUP BY ALL
