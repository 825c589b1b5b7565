-- Per day and merchant: distinct parking transaction ids, authorization ids and the ids on both.
WITH t AS (SELECT DISTINCT CAST(entry_ts AS DATE) AS day, merchant_id, txn_id FROM toll_txns WHERE kind = 'parking'),
     a AS (SELECT DISTINCT CAST(entry_ts AS DATE) AS day, merchant_id, txn_id FROM authorizations),
     g AS (SELECT day, merchant_id FROM t UNION SELECT day, merchant_id FROM a),
     c AS (
        SELECT g.day, g.merchant_id,
            (SELECT count(*) FROM t WHERE t.day IS NOT DISTINCT FROM g.day AND t.merchant_id IS NOT DISTINCT FROM g.merchant_id) AS txns,
            (SELECT count(*) FROM a WHERE a.day IS NOT DISTINCT FROM g.day AND a.merchant_id IS NOT DISTINCT FROM g.merchant_id) AS auths,
            (SELECT count(*) FROM t JOIN a ON t.txn_id = a.txn_id AND t.day IS NOT DISTINCT FROM a.day AND t.merchant_id IS NOT DISTINCT FROM a.merchant_id
              WHERE t.day IS NOT DISTINCT FROM g.day AND t.merchant_id IS NOT DISTINCT FROM g.merchant_id) AS matched
        FROM g)
SELECT day, merchant_id, txns, auths, matched, txns - matched AS txn_only, auths - matched AS auth_only FROM c
