-- account-months whose completed debits exceed 1.5 times completed credits
SELECT *, 'Month ' || flag_month || ': Debits ($' || regexp_replace(regexp_replace(CAST(total_debits AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '.0') || ') exceeded credits ($' || regexp_replace(regexp_replace(CAST(total_credits AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '.0') || ') by ' || regexp_replace(regexp_replace(CAST(excess_pct AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '.0') || '%' AS description
FROM (
WITH p AS ({_postings}),
m AS (SELECT account_id, strftime(txn_date AT TIME ZONE 'UTC', '%Y-%m') AS flag_month,
             coalesce(sum(CASE WHEN txn_type = 'DEBIT' THEN CAST(amount AS DECIMAL(15,2)) END), 0) AS d,
             coalesce(sum(CASE WHEN txn_type = 'CREDIT' THEN CAST(amount AS DECIMAL(15,2)) END), 0) AS c
      FROM p WHERE status = 'COMPLETED' AND txn_date IS NOT NULL GROUP BY ALL)
SELECT CAST(NULL AS BIGINT) AS transaction_id, m.account_id, a.customer_id, 'SPENDING_EXCEEDS_INCOME' AS flag_type,
       'HIGH' AS severity, m.flag_month, CAST(d AS DECIMAL(15,2)) AS total_debits, CAST(c AS DECIMAL(15,2)) AS total_credits,
       CAST(((2 * CAST((d - c) * 100 AS HUGEINT) * 1000 + CAST(c * 100 AS HUGEINT)) // (2 * CAST(c * 100 AS HUGEINT))) / 10
            AS DECIMAL(12,1)) AS excess_pct
FROM m JOIN accounts a ON a.account_id = m.account_id
WHERE c > 0 AND d > 1.5 * c
)
