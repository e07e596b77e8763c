-- active checking and savings accounts of existing customers
SELECT account_id, customer_id, account_type, CAST(balance AS DECIMAL(15,2)) AS balance FROM accounts
WHERE account_type IN ('CHECKING', 'SAVINGS') AND is_active = 1 AND customer_id IN (SELECT customer_id FROM customers)
