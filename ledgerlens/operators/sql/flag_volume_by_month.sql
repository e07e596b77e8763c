-- flags per rule and month, with distinct customers
WITH f AS ({fraud_flags}), p AS ({_postings})
SELECT f.flag_type, coalesce(f.flag_month, strftime(p.txn_date AT TIME ZONE 'UTC', '%Y-%m')) AS month,
       count(*)::BIGINT AS flags, count(DISTINCT f.customer_id)::BIGINT AS customers
FROM f LEFT JOIN p ON p.transaction_id = f.transaction_id
GROUP BY 1, 2
