-- One row per transaction id: the version posted last (further ties: largest values first).
SELECT txn_id, subscription_id, merchant_id, kind, txn_ts, reference_date, entry_ts, posted_ts, amount, discount, gateway_ref
FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY posted_ts DESC, subscription_id DESC NULLS LAST,
        merchant_id DESC NULLS LAST, kind DESC NULLS LAST, txn_ts DESC, reference_date DESC NULLS LAST,
        entry_ts DESC NULLS LAST, amount DESC NULLS LAST, discount DESC NULLS LAST, gateway_ref DESC NULLS LAST) AS pick
    FROM toll_txns
) WHERE pick = 1
