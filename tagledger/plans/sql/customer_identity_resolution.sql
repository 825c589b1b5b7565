WITH RECURSIVE known AS (
  SELECT DISTINCT customer_id, document FROM (
    SELECT customer_id, ltrim(replace(replace(document, '.', ''), '-', ''), '0') AS document FROM activations
    UNION ALL
    SELECT a.customer_id, ltrim(replace(replace(c.document, '.', ''), '-', ''), '0')
    FROM contract_activations l JOIN partner_contracts c USING (contract_id) JOIN activations a USING (subscription_id)
  ) WHERE customer_id IS NOT NULL AND document <> ''
), reached AS (
  SELECT DISTINCT customer_id, customer_id AS other FROM activations WHERE customer_id IS NOT NULL
  UNION
  SELECT r.customer_id, k2.customer_id FROM reached r JOIN known k ON k.customer_id = r.other JOIN known k2 ON k2.document = k.document
), party AS (
  SELECT customer_id, min(other) AS party_id, count(*) AS customers FROM reached GROUP BY customer_id
)
SELECT customer_id, party_id, customers, (SELECT count(DISTINCT k.document) FROM known k JOIN party q USING (customer_id) WHERE q.party_id = p.party_id) AS documents
FROM party p
