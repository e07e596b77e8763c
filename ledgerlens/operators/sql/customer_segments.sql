-- customer segments from true totals
WITH s AS ({_segment_inputs})
SELECT customer_id, full_name, CAST(assets AS DECIMAL(15,2)) AS total_assets, avg_monthly_income, days_since_last_txn,
       n::BIGINT AS total_txns, CAST(coalesce(rate, 0) AS DECIMAL(12,1)) AS savings_rate_pct,
       CASE WHEN days_since_last_txn > 90 THEN 'CHURNED' WHEN assets > 50000 AND rate > 50 THEN 'HIGH VALUE'
            WHEN rate > 60 THEN 'GROWING' WHEN rate BETWEEN 20 AND 60 THEN 'STABLE' WHEN rate < 20 THEN 'AT RISK'
            WHEN rate IS NULL AND assets < 1000 THEN 'AT RISK' ELSE 'STABLE' END AS segment,
       CASE WHEN days_since_last_txn > 90 THEN 'Send re-engagement offer'
            WHEN assets > 50000 AND rate > 50 THEN 'Offer premium investment products'
            WHEN rate > 60 THEN 'Offer high-yield savings account' WHEN rate BETWEEN 20 AND 60 THEN 'Standard engagement'
            WHEN rate < 20 THEN 'Send budgeting tips + financial advisor' ELSE 'Standard engagement' END AS recommended_action
FROM s
