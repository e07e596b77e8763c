-- postings with at least two other completed postings within ten minutes either side (pairwise definition)
WITH p AS ({_postings})
SELECT r.transaction_id, r.account_id, a.customer_id, 'VELOCITY_FRAUD' AS flag_type, 'CRITICAL' AS severity,
       count(*)::BIGINT AS nearby_completed, 'Multiple rapid transactions detected within 10 minutes' AS description
FROM p r JOIN accounts a ON a.account_id = r.account_id
JOIN p o ON o.account_id = r.account_id AND o.transaction_id <> r.transaction_id AND o.status = 'COMPLETED'
        AND o.txn_date IS NOT NULL AND abs(epoch_us(o.txn_date) - epoch_us(r.txn_date)) <= 600000000
WHERE r.txn_date IS NOT NULL
GROUP BY r.transaction_id, r.account_id, a.customer_id
HAVING count(*) >= 2
