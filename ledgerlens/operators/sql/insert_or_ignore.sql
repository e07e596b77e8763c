-- accounts an empty table keeps when rows are offered in ascending account_id
WITH v AS (SELECT * FROM accounts WHERE customer_id IS NOT NULL AND account_number IS NOT NULL
           AND account_type IN ('CHECKING', 'SAVINGS', 'CREDIT', 'LOAN'))
SELECT * FROM v WHERE account_id = (SELECT min(account_id) FROM v w WHERE w.account_number = v.account_number)
