-- completed flows per existing customer and month having any dated posting
WITH p AS ({_postings})
SELECT a.customer_id, c.full_name, strftime(p.txn_date AT TIME ZONE 'UTC', '%Y-%m') AS month,
       coalesce(sum(CASE WHEN p.status = 'COMPLETED' AND p.txn_type = 'CREDIT' THEN CAST(p.amount AS DECIMAL(15,2)) END), 0) AS income,
       coalesce(sum(CASE WHEN p.status = 'COMPLETED' AND p.txn_type = 'DEBIT' THEN CAST(p.amount AS DECIMAL(15,2)) END), 0) AS expenses,
       count(*) FILTER (WHERE p.status = 'COMPLETED') AS txn_count
FROM p JOIN accounts a ON a.account_id = p.account_id JOIN customers c ON c.customer_id = a.customer_id
WHERE p.txn_date IS NOT NULL
GROUP BY ALL
