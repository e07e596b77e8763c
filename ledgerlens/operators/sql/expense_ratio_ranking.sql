-- spending as a share of income per customer, ranked highest first
WITH p AS ({_postings}),
g AS (SELECT a.customer_id, c.full_name,
             coalesce(sum(CASE WHEN p.txn_type = 'DEBIT' THEN CAST(p.amount AS DECIMAL(15,2)) END), 0) AS e,
             coalesce(sum(CASE WHEN p.txn_type = 'CREDIT' THEN CAST(p.amount AS DECIMAL(15,2)) END), 0) AS i
      FROM p JOIN accounts a ON a.account_id = p.account_id JOIN customers c ON c.customer_id = a.customer_id
      WHERE p.status = 'COMPLETED' GROUP BY ALL)
SELECT customer_id, full_name, CAST(e AS DECIMAL(15,2)) AS total_expenses, CAST(i AS DECIMAL(15,2)) AS total_income,
       CASE WHEN i <> 0 THEN CAST(sign(e) * sign(i) * ((2 * abs(CAST(e * 100 AS HUGEINT)) * 10000 + abs(CAST(i * 100 AS HUGEINT)))
            // (2 * abs(CAST(i * 100 AS HUGEINT)))) / 100 AS DECIMAL(12,2)) END AS expense_ratio_pct,
       (CASE WHEN i = 0 THEN 1 + (SELECT count(*) FROM g g2 WHERE g2.i <> 0)
             ELSE 1 + (SELECT count(*) FROM g g2 WHERE g2.i <> 0 AND
                  (CASE WHEN g2.i > 0 THEN 1 ELSE -1 END) * (CASE WHEN g.i > 0 THEN 1 ELSE -1 END) * (g2.e * g.i - g.e * g2.i) > 0) END
       )::INTEGER AS rank_highest_spender
FROM g
