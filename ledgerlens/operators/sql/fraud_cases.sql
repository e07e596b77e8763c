-- Open flags in order of time; a silence of more than seven days begins a new case.
WITH t AS (SELECT DISTINCT transaction_id, txn_date, CAST(amount AS DECIMAL(15,2)) AS amount FROM txns),
f AS (SELECT r.customer_id, r.account_id, r.transaction_id, r.severity, t.amount,
             coalesce(t.txn_date, (CAST(r.flag_month || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH) AT TIME ZONE 'UTC') AS moment
      FROM ({replace_flags}) r LEFT JOIN t USING (transaction_id) WHERE NOT r.is_reviewed),
g AS (SELECT *, CASE WHEN moment <= lag(moment) OVER w + INTERVAL 168 HOUR THEN 0 WHEN moment IS NULL AND row_number() OVER w > 1
             AND lag(moment) OVER w IS NULL THEN 0 ELSE 1 END AS begins
      FROM f WINDOW w AS (PARTITION BY customer_id ORDER BY moment NULLS LAST)),
n AS (SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY moment NULLS LAST ROWS UNBOUNDED PRECEDING) AS case_number FROM g),
amounts AS (SELECT customer_id, case_number, sum(amount) AS amount
            FROM (SELECT DISTINCT customer_id, case_number, transaction_id, amount FROM n) GROUP BY 1, 2)
SELECT customer_id, case_number, min(moment) AS first_at, max(moment) AS last_at, count(*) AS flags, count(DISTINCT account_id) AS accounts,
  CASE WHEN bool_or(severity = 'CRITICAL') THEN 'CRITICAL' WHEN bool_or(severity = 'HIGH') THEN 'HIGH'
       WHEN bool_or(severity = 'MEDIUM') THEN 'MEDIUM' ELSE 'LOW' END AS severity,
  coalesce(any_value(a.amount), 0) AS amount
FROM n JOIN amounts a USING (customer_id, case_number) GROUP BY 1, 2
