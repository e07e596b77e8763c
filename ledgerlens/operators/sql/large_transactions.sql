-- completed debits above three times the account's mean completed debit
SELECT *, 'Debit of $' || regexp_replace(regexp_replace(CAST(amount AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '.0') || ' exceeds 3x account avg ($' || regexp_replace(regexp_replace(CAST(account_mean AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '.0') || ')' AS description
FROM (
WITH p AS ({_postings}),
d AS (SELECT transaction_id, account_id, CAST(amount AS DECIMAL(15,2)) AS amount FROM p
      WHERE status = 'COMPLETED' AND txn_type = 'DEBIT'),
s AS (SELECT account_id, sum(amount) AS total, count(*) AS n FROM d GROUP BY account_id)
SELECT d.transaction_id, d.account_id, a.customer_id, 'LARGE_TRANSACTION' AS flag_type, 'HIGH' AS severity, d.amount,
       CAST(sign(s.total) * ((2 * abs(CAST(s.total * 100 AS HUGEINT)) + s.n) // (2 * s.n)) / 100 AS DECIMAL(15,2)) AS account_mean
FROM d JOIN s USING (account_id) JOIN accounts a ON a.account_id = d.account_id
WHERE d.amount * s.n > 3 * s.total
)
