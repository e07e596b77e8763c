-- Entries with a partner stand alone; all others get a counter-entry in their category's book.
WITH e AS (
  SELECT DISTINCT transaction_id, account_id, category_id, txn_date, txn_type, reference_id, CAST(amount AS DECIMAL(15,2)) AS amount
  FROM txns WHERE status = 'COMPLETED' AND txn_type IN ('DEBIT', 'CREDIT')),
m AS (SELECT e.*, trim(reference_id, ' ') <> '' AND 1 = (SELECT count(*) FROM e o WHERE o.reference_id = e.reference_id AND o.transaction_id <> e.transaction_id)
             AND EXISTS (SELECT 1 FROM e o WHERE o.reference_id = e.reference_id AND o.amount = e.amount AND o.txn_type <> e.txn_type) AS paired,
             strftime(txn_date AT TIME ZONE 'UTC', '%Y-%m') AS month FROM e),
j AS (
  SELECT month, 'ACCOUNT' AS book_type, coalesce(upper(trim(account_type, ' ')), 'UNKNOWN') AS book, txn_type, amount
  FROM m LEFT JOIN accounts USING (account_id)
  UNION ALL
  SELECT month, 'CATEGORY', coalesce(category_name, 'UNKNOWN'), CASE txn_type WHEN 'DEBIT' THEN 'CREDIT' ELSE 'DEBIT' END, amount
  FROM m LEFT JOIN categories USING (category_id) WHERE paired IS NOT TRUE)
SELECT month, book_type, book, count(*) AS entries, coalesce(sum(amount) FILTER (txn_type = 'DEBIT'), 0) AS debits,
       coalesce(sum(amount) FILTER (txn_type = 'CREDIT'), 0) AS credits
FROM j GROUP BY 1, 2, 3
