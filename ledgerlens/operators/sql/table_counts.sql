-- stored rows and distinct first-column values per table
SELECT 'customers' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT customer_id)::BIGINT AS distinct_ids FROM customers
UNION ALL SELECT 'accounts', count(*), count(DISTINCT account_id) FROM accounts
UNION ALL SELECT 'categories', count(*), count(DISTINCT category_id) FROM categories
UNION ALL SELECT 'txns', count(*), count(DISTINCT transaction_id) FROM txns
UNION ALL SELECT 'loan_payments', count(*), count(DISTINCT payment_id) FROM loan_payments
UNION ALL SELECT 'instruments', count(*), count(DISTINCT symbol) FROM instruments
UNION ALL SELECT 'raw_payloads', count(*), count(DISTINCT payload_id) FROM raw_payloads
UNION ALL SELECT 'trades', count(*), count(DISTINCT trade_id) FROM trades
UNION ALL SELECT 'flag_reviews', count(*), count(DISTINCT review_id) FROM flag_reviews
UNION ALL SELECT 'api_run_log', count(*), count(DISTINCT log_id) FROM api_run_log
