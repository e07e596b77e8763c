-- Every purchase against every fraud of its account.
WITH t AS (SELECT DISTINCT transaction_id, account_id, txn_date, status, txn_type, merchant_name FROM txns WHERE txn_date IS NOT NULL),
v AS (SELECT transaction_id, arg_max(is_confirmed_fraud, (reviewed_at, review_id)) AS verdict
      FROM flag_reviews WHERE transaction_id IS NOT NULL GROUP BY 1),
f AS (SELECT t.* FROM t JOIN v USING (transaction_id) WHERE verdict = 1),
p AS (SELECT lower(trim(merchant_name, ' ')) AS merchant, account_id, txn_date FROM t
      WHERE status = 'COMPLETED' AND txn_type = 'DEBIT' AND trim(merchant_name, ' ') <> ''
        AND transaction_id NOT IN (SELECT transaction_id FROM f)),
hit AS (SELECT DISTINCT merchant, p.account_id FROM p JOIN f ON f.account_id = p.account_id
        AND f.txn_date > p.txn_date AND f.txn_date <= p.txn_date + INTERVAL 720 HOUR),
a AS (SELECT merchant, count(DISTINCT account_id) AS accounts FROM p GROUP BY 1),
h AS (SELECT merchant, count(*) AS victims FROM hit GROUP BY 1)
SELECT merchant, accounts, coalesce(victims, 0) AS victims,
  CAST((20000 * coalesce(victims, 0) + accounts) // (2 * accounts) / 10000.0 AS DECIMAL(5,4)) AS victim_share
FROM a LEFT JOIN h USING (merchant)
