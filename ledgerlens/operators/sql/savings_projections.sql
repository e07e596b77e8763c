-- twelve-month compound-interest projection of active savings accounts
SELECT c.customer_id, c.full_name, a.account_id, a.account_number, CAST(a.balance AS DECIMAL(15,2)) AS principal,
       3.5::DOUBLE AS annual_rate_pct, m.n::INTEGER AS month_number,
       round(CAST(CAST(a.balance AS DECIMAL(15,2)) AS DOUBLE) * pow(1 + 3.5 / 1200, m.n), 2) AS projected_balance,
       round(CAST(CAST(a.balance AS DECIMAL(15,2)) AS DOUBLE) * pow(1 + 3.5 / 1200, m.n) - CAST(CAST(a.balance AS DECIMAL(15,2)) AS DOUBLE), 2) AS interest_earned
FROM accounts a JOIN customers c ON c.customer_id = a.customer_id, range(1, 13) m(n)
WHERE a.account_type = 'SAVINGS' AND a.is_active = 1 AND a.balance > 0
