-- completed debits above three times the account's mean completed posting
SELECT *, 'Transaction of $' || regexp_replace(regexp_replace(CAST(amount AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '.0') || ' is more than 3x the account average of $' || regexp_replace(regexp_replace(CAST(account_mean AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '.0') AS description
FROM (
WITH p AS ({_postings}),
c AS (SELECT transaction_id, account_id, txn_type, CAST(amount AS DECIMAL(15,2)) AS amount FROM p WHERE status = 'COMPLETED'),
s AS (SELECT account_id, sum(amount) AS total, count(*) AS n FROM c GROUP BY account_id)
SELECT c.transaction_id, c.account_id, a.customer_id, 'LARGE_TRANSACTION' AS flag_type, 'HIGH' AS severity, c.amount,
       CAST(sign(s.total) * ((2 * abs(CAST(s.total * 100 AS HUGEINT)) + s.n) // (2 * s.n)) / 100 AS DECIMAL(15,2)) AS account_mean
FROM c JOIN s USING (account_id) JOIN accounts a ON a.account_id = c.account_id
WHERE c.txn_type = 'DEBIT' AND c.amount * s.n > 3 * s.total
)
