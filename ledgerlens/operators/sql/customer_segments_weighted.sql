-- segments with the legacy join-inflated totals, computed by the literal fan-out join
WITH s AS ({_segment_inputs}),
p AS (SELECT * FROM ({_postings}) WHERE status = 'COMPLETED'),
months AS (SELECT DISTINCT a.customer_id, strftime(p.txn_date AT TIME ZONE 'UTC', '%Y-%m') AS m
           FROM p JOIN accounts a ON a.account_id = p.account_id WHERE p.txn_type = 'CREDIT' AND p.txn_date IS NOT NULL),
fan AS (SELECT a.customer_id, sum(greatest(coalesce(CAST(a.balance AS DECIMAL(15,2)), 0), 0)) AS assets, count(p.transaction_id) AS n
        FROM accounts a LEFT JOIN p ON p.account_id = a.account_id
             LEFT JOIN months ON months.customer_id = a.customer_id GROUP BY 1),
w AS (SELECT s.*, fan.assets AS wassets, fan.n AS wn FROM s JOIN fan USING (customer_id))
SELECT customer_id, full_name, CAST(wassets AS DECIMAL(18,2)) AS total_assets, avg_monthly_income, days_since_last_txn,
       wn::BIGINT AS total_txns, CAST(coalesce(rate, 0) AS DECIMAL(12,1)) AS savings_rate_pct,
       CASE WHEN days_since_last_txn > 90 THEN 'CHURNED' WHEN wassets > 50000 AND rate > 50 THEN 'HIGH VALUE'
            WHEN rate > 60 THEN 'GROWING' WHEN rate BETWEEN 20 AND 60 THEN 'STABLE' WHEN rate < 20 THEN 'AT RISK'
            WHEN rate IS NULL AND wassets < 1000 THEN 'AT RISK' ELSE 'STABLE' END AS segment,
       CASE WHEN days_since_last_txn > 90 THEN 'Send re-engagement offer'
            WHEN wassets > 50000 AND rate > 50 THEN 'Offer premium investment products'
            WHEN rate > 60 THEN 'Offer high-yield savings account' WHEN rate BETWEEN 20 AND 60 THEN 'Standard engagement'
            WHEN rate < 20 THEN 'Send budgeting tips + financial advisor' ELSE 'Standard engagement' END AS recommended_action
FROM w
