-- first completed postings of an account in each foreign country (NOT EXISTS definition)
WITH p AS ({_postings})
SELECT r.transaction_id, r.account_id, a.customer_id, 'FOREIGN_TRANSACTION' AS flag_type, 'MEDIUM' AS severity,
       r.merchant_country, 'Transaction from unusual country: ' || r.merchant_country AS description
FROM p r JOIN accounts a ON a.account_id = r.account_id
WHERE r.status = 'COMPLETED' AND r.merchant_country IS NOT NULL AND r.merchant_country <> 'US'
  AND NOT EXISTS (SELECT 1 FROM p e WHERE e.account_id = r.account_id AND e.merchant_country = r.merchant_country
                  AND e.status = 'COMPLETED' AND e.txn_date < r.txn_date)
