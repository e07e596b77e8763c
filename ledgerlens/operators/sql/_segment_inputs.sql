-- per customer with accounts: assets, completed totals, recency, savings rate and monthly income
WITH p AS (SELECT * FROM ({_postings}) WHERE status = 'COMPLETED'),
acct AS (SELECT a.account_id, a.customer_id, greatest(coalesce(CAST(a.balance AS DECIMAL(15,2)), 0), 0) AS pos,
                count(p.transaction_id) AS n,
                coalesce(sum(CASE WHEN p.txn_type = 'CREDIT' THEN CAST(p.amount AS DECIMAL(15,2)) END), 0) AS cr,
                coalesce(sum(CASE WHEN p.txn_type = 'DEBIT' THEN CAST(p.amount AS DECIMAL(15,2)) END), 0) AS db,
                max(p.txn_date) AS last
         FROM accounts a LEFT JOIN p ON p.account_id = a.account_id GROUP BY ALL),
mi AS (SELECT a.customer_id, strftime(p.txn_date AT TIME ZONE 'UTC', '%Y-%m') AS m, sum(CAST(p.amount AS DECIMAL(15,2))) AS amt
       FROM p JOIN accounts a ON a.account_id = p.account_id WHERE p.txn_type = 'CREDIT' AND p.txn_date IS NOT NULL GROUP BY ALL),
mm AS (SELECT customer_id, count(*) AS months, sum(amt) AS income FROM mi GROUP BY 1),
cu AS (SELECT c.customer_id, c.full_name, sum(pos) AS assets, sum(n) AS n, sum(cr) AS cr, sum(db) AS db, max(last) AS last
       FROM customers c JOIN acct ON acct.customer_id = c.customer_id GROUP BY ALL)
SELECT cu.*, coalesce(mm.months, 0) AS months,
       CAST(coalesce(sign(mm.income) * ((2 * abs(CAST(mm.income * 100 AS HUGEINT)) + mm.months) // (2 * mm.months)) / 100, 0) AS DECIMAL(15,2)) AS avg_monthly_income,
       trunc((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(last)) / 86400000000)::INTEGER AS days_since_last_txn,
       CASE WHEN cr <> 0 THEN CAST(sign(cr - db) * sign(cr) * ((2 * abs(CAST((cr - db) * 100 AS HUGEINT)) * 1000 + abs(CAST(cr * 100 AS HUGEINT)))
            // (2 * abs(CAST(cr * 100 AS HUGEINT)))) / 10 AS DECIMAL(12,1)) END AS rate
FROM cu LEFT JOIN mm USING (customer_id)
