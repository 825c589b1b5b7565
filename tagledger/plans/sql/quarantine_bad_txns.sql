-- Transaction rows failing a check, with the first failing check.
SELECT t.*, CASE WHEN t.subscription_id IS NULL THEN 'no_subscription'
                 WHEN t.merchant_id IS NULL THEN 'no_merchant'
                 WHEN t.merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL) THEN 'unknown_merchant'
                 WHEN t.amount IS NULL THEN 'no_amount' END AS reason
FROM toll_txns t
WHERE t.subscription_id IS NULL OR t.merchant_id IS NULL OR t.amount IS NULL
   OR t.merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL)
