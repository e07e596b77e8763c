-- card balances against the customer's limit, percentage and score
WITH u AS (
  SELECT a.customer_id,
         coalesce(sum(CASE WHEN a.account_type = 'CREDIT' THEN coalesce(abs(CAST(a.balance AS DECIMAL(15,2))), 0) END), 0) AS used,
         coalesce(sum(CASE WHEN a.account_type = 'CREDIT' THEN coalesce(CAST(c.credit_limit AS DECIMAL(15,2)), 0) END), 0) AS lim
  FROM accounts a JOIN customers c ON c.customer_id = a.customer_id
  GROUP BY a.customer_id)
SELECT customer_id, CAST(used AS DECIMAL(15,2)) AS total_credit_used, CAST(lim AS DECIMAL(15,2)) AS total_credit_limit,
       CAST(CASE WHEN lim = 0 THEN 0
            ELSE ((2 * CAST(used * 100 AS HUGEINT) * 10000 + CAST(lim * 100 AS HUGEINT)) // (2 * CAST(lim * 100 AS HUGEINT))) / 100 END
            AS DECIMAL(12,2)) AS utilization_pct,
       (CASE WHEN lim = 0 THEN 80 WHEN used * 100 <= lim * 10 THEN 100 WHEN used * 100 <= lim * 30 THEN 85
             WHEN used * 100 <= lim * 50 THEN 65 WHEN used * 100 <= lim * 70 THEN 45 ELSE 20 END)::INTEGER AS utilization_score
FROM u
