-- per borrower: problematic instalments, share, worst lateness, unpaid amount
SELECT c.customer_id, c.full_name, count(*)::BIGINT AS total_loan_payments,
       count(*) FILTER (WHERE l.status IN ('OVERDUE', 'PARTIAL') OR l.days_late > 0)::BIGINT AS problematic_payments,
       CAST(((2 * 1000 * count(*) FILTER (WHERE l.status IN ('OVERDUE', 'PARTIAL') OR l.days_late > 0) + count(*)) // (2 * count(*))) / 10
            AS DECIMAL(5,1)) AS pct_problematic,
       max(l.days_late)::INTEGER AS worst_late_days,
       CAST(sum(CASE WHEN l.amount_paid IS NOT NULL THEN CAST(l.amount_due AS DECIMAL(15,2)) - CAST(l.amount_paid AS DECIMAL(15,2)) END)
            AS DECIMAL(15,2)) AS total_unpaid
FROM loan_payments l JOIN accounts a ON a.account_id = l.account_id JOIN customers c ON c.customer_id = a.customer_id
GROUP BY ALL
