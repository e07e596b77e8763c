-- instalment outcomes and repayment score per account holder
SELECT a.customer_id,
       count(l.payment_id)::BIGINT AS total_payments,
       count(*) FILTER (WHERE l.status = 'PAID')::BIGINT AS on_time_payments,
       count(*) FILTER (WHERE l.status = 'OVERDUE')::BIGINT AS missed_payments,
       count(*) FILTER (WHERE l.status = 'PARTIAL')::BIGINT AS partial_payments,
       count(*) FILTER (WHERE l.days_late > 0)::BIGINT AS late_payments,
       max(l.days_late)::INTEGER AS max_days_late,
       greatest(0, 100 - 25 * count(*) FILTER (WHERE l.status = 'OVERDUE')
                       - 10 * count(*) FILTER (WHERE l.status = 'PARTIAL')
                       - 5 * count(*) FILTER (WHERE l.days_late BETWEEN 1 AND 29)
                       - 15 * count(*) FILTER (WHERE l.days_late BETWEEN 30 AND 59)
                       - 30 * count(*) FILTER (WHERE l.days_late >= 60))::INTEGER AS payment_score
FROM accounts a LEFT JOIN loan_payments l ON l.account_id = a.account_id
GROUP BY a.customer_id
