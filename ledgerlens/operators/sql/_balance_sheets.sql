-- assets, liabilities and net worth per customer with accounts
SELECT c.customer_id, c.full_name,
       CAST(sum(CASE WHEN CAST(a.balance AS DECIMAL(15,2)) > 0 THEN CAST(a.balance AS DECIMAL(15,2)) ELSE 0 END) AS DECIMAL(15,2)) AS total_assets,
       CAST(abs(sum(CASE WHEN CAST(a.balance AS DECIMAL(15,2)) < 0 THEN CAST(a.balance AS DECIMAL(15,2)) ELSE 0 END)) AS DECIMAL(15,2)) AS total_liabilities,
       CAST(sum(coalesce(CAST(a.balance AS DECIMAL(15,2)), 0)) AS DECIMAL(15,2)) AS net_worth
FROM customers c JOIN accounts a ON a.customer_id = c.customer_id GROUP BY ALL
