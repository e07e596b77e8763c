-- every declared-constraint violation of the ledger
WITH v AS (
  SELECT 'customers' AS table_name, 'NOT_NULL' AS rule, 'full_name' AS column_name, customer_id AS row_key FROM customers WHERE full_name IS NULL
  UNION ALL SELECT 'customers', 'NOT_NULL', 'email', customer_id FROM customers WHERE email IS NULL
  UNION ALL SELECT 'accounts', 'NOT_NULL', 'customer_id', account_id FROM accounts WHERE customer_id IS NULL
  UNION ALL SELECT 'accounts', 'NOT_NULL', 'account_type', account_id FROM accounts WHERE account_type IS NULL
  UNION ALL SELECT 'accounts', 'NOT_NULL', 'account_number', account_id FROM accounts WHERE account_number IS NULL
  UNION ALL SELECT 'categories', 'NOT_NULL', 'category_name', category_id FROM categories WHERE category_name IS NULL
  UNION ALL SELECT 'categories', 'NOT_NULL', 'category_type', category_id FROM categories WHERE category_type IS NULL
  UNION ALL SELECT 'txns', 'NOT_NULL', 'account_id', transaction_id FROM txns WHERE account_id IS NULL
  UNION ALL SELECT 'txns', 'NOT_NULL', 'amount', transaction_id FROM txns WHERE amount IS NULL
  UNION ALL SELECT 'txns', 'NOT_NULL', 'txn_type', transaction_id FROM txns WHERE txn_type IS NULL
  UNION ALL SELECT 'loan_payments', 'NOT_NULL', 'account_id', payment_id FROM loan_payments WHERE account_id IS NULL
  UNION ALL SELECT 'loan_payments', 'NOT_NULL', 'due_date', payment_id FROM loan_payments WHERE due_date IS NULL
  UNION ALL SELECT 'loan_payments', 'NOT_NULL', 'amount_due', payment_id FROM loan_payments WHERE amount_due IS NULL
  UNION ALL SELECT 'loan_payments', 'NOT_NULL', 'principal', payment_id FROM loan_payments WHERE principal IS NULL
  UNION ALL SELECT 'loan_payments', 'NOT_NULL', 'interest', payment_id FROM loan_payments WHERE interest IS NULL
  UNION ALL SELECT 'accounts', 'ENUM', 'account_type', account_id FROM accounts WHERE account_type NOT IN ('CHECKING', 'SAVINGS', 'CREDIT', 'LOAN')
  UNION ALL SELECT 'categories', 'ENUM', 'category_type', category_id FROM categories WHERE category_type NOT IN ('INCOME', 'EXPENSE', 'TRANSFER')
  UNION ALL SELECT 'txns', 'ENUM', 'txn_type', transaction_id FROM txns WHERE txn_type NOT IN ('DEBIT', 'CREDIT')
  UNION ALL SELECT 'txns', 'ENUM', 'channel', transaction_id FROM txns WHERE channel NOT IN ('ATM', 'ONLINE', 'POS', 'TRANSFER', 'DIRECT_DEPOSIT')
  UNION ALL SELECT 'txns', 'ENUM', 'status', transaction_id FROM txns WHERE status NOT IN ('COMPLETED', 'PENDING', 'FAILED', 'REVERSED')
  UNION ALL SELECT 'loan_payments', 'ENUM', 'status', payment_id FROM loan_payments WHERE status NOT IN ('PENDING', 'PAID', 'OVERDUE', 'PARTIAL')
  UNION ALL SELECT 'customers', 'PRIMARY_KEY', 'customer_id', customer_id FROM customers GROUP BY 4 HAVING count(*) > 1
  UNION ALL SELECT 'accounts', 'PRIMARY_KEY', 'account_id', account_id FROM accounts GROUP BY 4 HAVING count(*) > 1
  UNION ALL SELECT 'categories', 'PRIMARY_KEY', 'category_id', category_id FROM categories GROUP BY 4 HAVING count(*) > 1
  UNION ALL SELECT 'txns', 'PRIMARY_KEY', 'transaction_id', transaction_id FROM txns GROUP BY 4 HAVING count(*) > 1
  UNION ALL SELECT 'loan_payments', 'PRIMARY_KEY', 'payment_id', payment_id FROM loan_payments GROUP BY 4 HAVING count(*) > 1
  UNION ALL SELECT 'customers', 'UNIQUE', 'email', c.customer_id FROM customers c
            WHERE EXISTS (SELECT 1 FROM customers d WHERE d.email = c.email AND d.customer_id <> c.customer_id)
  UNION ALL SELECT 'accounts', 'UNIQUE', 'account_number', a.account_id FROM accounts a
            WHERE EXISTS (SELECT 1 FROM accounts b WHERE b.account_number = a.account_number AND b.account_id <> a.account_id)
  UNION ALL SELECT 'categories', 'UNIQUE', 'category_name', a.category_id FROM categories a
            WHERE EXISTS (SELECT 1 FROM categories b WHERE b.category_name = a.category_name AND b.category_id <> a.category_id)
  UNION ALL SELECT 'accounts', 'FOREIGN_KEY', 'customer_id', account_id FROM accounts
            WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
  UNION ALL SELECT 'txns', 'FOREIGN_KEY', 'account_id', transaction_id FROM txns
            WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)
  UNION ALL SELECT 'txns', 'FOREIGN_KEY', 'category_id', transaction_id FROM txns
            WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories)
  UNION ALL SELECT 'loan_payments', 'FOREIGN_KEY', 'account_id', payment_id FROM loan_payments
            WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)
  UNION ALL SELECT 'customers', 'LENGTH', 'full_name', customer_id FROM customers WHERE length(full_name) > 100
  UNION ALL SELECT 'customers', 'LENGTH', 'email', customer_id FROM customers WHERE length(email) > 150
  UNION ALL SELECT 'customers', 'LENGTH', 'phone', customer_id FROM customers WHERE length(phone) > 20
  UNION ALL SELECT 'accounts', 'LENGTH', 'account_number', account_id FROM accounts WHERE length(account_number) > 30
  UNION ALL SELECT 'accounts', 'LENGTH', 'currency', account_id FROM accounts WHERE length(currency) > 3
  UNION ALL SELECT 'categories', 'LENGTH', 'category_name', category_id FROM categories WHERE length(category_name) > 50
  UNION ALL SELECT 'txns', 'LENGTH', 'reference_id', transaction_id FROM txns WHERE length(reference_id) > 50
  UNION ALL SELECT 'txns', 'LENGTH', 'merchant_name', transaction_id FROM txns WHERE length(merchant_name) > 100
  UNION ALL SELECT 'txns', 'LENGTH', 'merchant_city', transaction_id FROM txns WHERE length(merchant_city) > 100
  UNION ALL SELECT 'txns', 'LENGTH', 'merchant_country', transaction_id FROM txns WHERE length(merchant_country) > 2)
SELECT DISTINCT table_name, rule, column_name, row_key::BIGINT AS row_key FROM v
