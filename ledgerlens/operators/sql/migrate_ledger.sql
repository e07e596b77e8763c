-- values that do not fit the exact-typed target tables
WITH v AS (
  SELECT 'customers' AS table_name, customer_id AS row_id, 'full_name' AS column_name, 'too_long' AS rule FROM customers WHERE length(full_name) > 100
  UNION ALL SELECT 'customers', customer_id, 'email', 'too_long' FROM customers WHERE length(email) > 150
  UNION ALL SELECT 'customers', customer_id, 'phone', 'too_long' FROM customers WHERE length(phone) > 20
  UNION ALL SELECT 'customers', customer_id, 'credit_limit', 'out_of_range' FROM customers WHERE abs(CAST(credit_limit AS DECIMAL(38,2))) >= 1e13
  UNION ALL SELECT 'customers', customer_id, 'is_active', 'not_boolean' FROM customers WHERE is_active NOT IN (0, 1)
  UNION ALL SELECT 'accounts', account_id, 'account_number', 'too_long' FROM accounts WHERE length(account_number) > 30
  UNION ALL SELECT 'accounts', account_id, 'currency', 'too_long' FROM accounts WHERE length(currency) > 3
  UNION ALL SELECT 'accounts', account_id, 'balance', 'out_of_range' FROM accounts WHERE abs(CAST(balance AS DECIMAL(38,2))) >= 1e13
  UNION ALL SELECT 'accounts', account_id, 'is_active', 'not_boolean' FROM accounts WHERE is_active NOT IN (0, 1)
  UNION ALL SELECT 'categories', category_id, 'category_name', 'too_long' FROM categories WHERE length(category_name) > 50
  UNION ALL SELECT 'txns', transaction_id, 'reference_id', 'too_long' FROM txns WHERE length(reference_id) > 50
  UNION ALL SELECT 'txns', transaction_id, 'merchant_name', 'too_long' FROM txns WHERE length(merchant_name) > 100
  UNION ALL SELECT 'txns', transaction_id, 'merchant_city', 'too_long' FROM txns WHERE length(merchant_city) > 100
  UNION ALL SELECT 'txns', transaction_id, 'merchant_country', 'too_long' FROM txns WHERE length(merchant_country) > 2
  UNION ALL SELECT 'txns', transaction_id, 'amount', 'out_of_range' FROM txns WHERE abs(CAST(amount AS DECIMAL(38,2))) >= 1e13
  UNION ALL SELECT 'loan_payments', payment_id, 'amount_due', 'out_of_range' FROM loan_payments WHERE abs(CAST(amount_due AS DECIMAL(38,2))) >= 1e13
  UNION ALL SELECT 'loan_payments', payment_id, 'principal', 'out_of_range' FROM loan_payments WHERE abs(CAST(principal AS DECIMAL(38,2))) >= 1e13
  UNION ALL SELECT 'loan_payments', payment_id, 'interest', 'out_of_range' FROM loan_payments WHERE abs(CAST(interest AS DECIMAL(38,2))) >= 1e13
  UNION ALL SELECT 'loan_payments', payment_id, 'amount_paid', 'out_of_range' FROM loan_payments WHERE abs(CAST(amount_paid AS DECIMAL(38,2))) >= 1e13)
SELECT DISTINCT table_name, row_id::BIGINT AS row_id, column_name, rule FROM v
