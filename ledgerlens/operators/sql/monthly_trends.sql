-- per customer and month: flows, net savings, change from the prior month and savings rate
WITH f AS ({_customer_month_flows})
SELECT customer_id, full_name, month, CAST(income AS DECIMAL(15,2)) AS income, CAST(expenses AS DECIMAL(15,2)) AS expenses,
       CAST(income - expenses AS DECIMAL(15,2)) AS net_savings, txn_count::BIGINT AS txn_count,
       CAST((income - expenses) - lag(income - expenses) OVER (PARTITION BY customer_id ORDER BY month) AS DECIMAL(15,2)) AS savings_mom_change,
       CAST(CASE WHEN income > 0 THEN sign(income - expenses) * ((2 * abs(CAST((income - expenses) * 100 AS HUGEINT)) * 1000
            + CAST(income * 100 AS HUGEINT)) // (2 * CAST(income * 100 AS HUGEINT))) / 10 ELSE 0 END AS DECIMAL(12,1)) AS savings_rate_pct
FROM f
