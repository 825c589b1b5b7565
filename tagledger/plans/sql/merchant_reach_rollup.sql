WITH latest AS (
  SELECT DISTINCT ON (txn_id) * FROM toll_txns
  ORDER BY txn_id, posted_ts DESC, subscription_id DESC NULLS LAST, merchant_id DESC NULLS LAST, txn_ts DESC NULLS LAST
), scoped AS (
  SELECT t.txn_ts, t.subscription_id, unnest([
    {'scope': 'merchant', 'id': t.merchant_id}, {'scope': 'group', 'id': m.group_id}, {'scope': 'network', 'id': NULL}]) AS s
  FROM latest t LEFT JOIN merchants m USING (merchant_id)
), dated AS (
  SELECT s.scope AS scope, s.id AS scope_id, subscription_id, unnest(['day', 'month', 'year']) AS period, txn_ts FROM scoped
)
SELECT scope, scope_id, period, CAST(date_trunc(period, txn_ts) AS DATE) AS start, count(*) AS txn_count, count(DISTINCT subscription_id) AS subscriptions
FROM dated GROUP BY ALL
