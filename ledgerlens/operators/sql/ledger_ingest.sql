-- rows read, written, repeated and quarantined per table by the validating ingest
WITH cu AS (SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id) = 1),
cu_ok AS (SELECT * FROM cu WHERE full_name IS NOT NULL AND email IS NOT NULL),
cu_kept AS (SELECT * FROM cu_ok c WHERE NOT EXISTS (SELECT 1 FROM cu_ok d WHERE d.email = c.email AND d.customer_id < c.customer_id)),
ca AS (SELECT * FROM categories QUALIFY row_number() OVER (PARTITION BY category_id) = 1),
ca_kept AS (SELECT * FROM ca WHERE category_name IS NOT NULL AND category_type IN ('INCOME', 'EXPENSE', 'TRANSFER')),
ac AS (SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY account_id) = 1),
ac_ok AS (SELECT * FROM ac WHERE customer_id IS NOT NULL AND account_number IS NOT NULL
          AND account_type IN ('CHECKING', 'SAVINGS', 'CREDIT', 'LOAN') AND customer_id IN (SELECT customer_id FROM cu_kept)),
ac_kept AS (SELECT * FROM ac_ok a WHERE NOT EXISTS (SELECT 1 FROM ac_ok b WHERE b.account_number = a.account_number AND b.account_id < a.account_id)),
tx AS (SELECT * FROM txns QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
tx_kept AS (SELECT * FROM tx WHERE account_id IS NOT NULL AND amount IS NOT NULL AND txn_type IN ('DEBIT', 'CREDIT')
            AND (channel IS NULL OR channel IN ('ATM', 'ONLINE', 'POS', 'TRANSFER', 'DIRECT_DEPOSIT'))
            AND (status IS NULL OR status IN ('COMPLETED', 'PENDING', 'FAILED', 'REVERSED'))
            AND account_id IN (SELECT account_id FROM ac_kept)
            AND (category_id IS NULL OR category_id IN (SELECT category_id FROM ca_kept))),
lp AS (SELECT * FROM loan_payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1),
lp_kept AS (SELECT * FROM lp WHERE account_id IS NOT NULL AND due_date IS NOT NULL AND amount_due IS NOT NULL
            AND principal IS NOT NULL AND interest IS NOT NULL
            AND (status IS NULL OR status IN ('PENDING', 'PAID', 'OVERDUE', 'PARTIAL'))
            AND account_id IN (SELECT account_id FROM ac_kept))
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read, (SELECT count(*) FROM cu_kept) AS rows_written,
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM cu) AS rows_repeated,
       (SELECT count(*) FROM cu) - (SELECT count(*) FROM cu_kept) AS rows_quarantined
UNION ALL SELECT 'categories', (SELECT count(*) FROM categories), (SELECT count(*) FROM ca_kept),
       (SELECT count(*) FROM categories) - (SELECT count(*) FROM ca), (SELECT count(*) FROM ca) - (SELECT count(*) FROM ca_kept)
UNION ALL SELECT 'accounts', (SELECT count(*) FROM accounts), (SELECT count(*) FROM ac_kept),
       (SELECT count(*) FROM accounts) - (SELECT count(*) FROM ac), (SELECT count(*) FROM ac) - (SELECT count(*) FROM ac_kept)
UNION ALL SELECT 'txns', (SELECT count(*) FROM txns), (SELECT count(*) FROM tx_kept),
       (SELECT count(*) FROM txns) - (SELECT count(*) FROM tx), (SELECT count(*) FROM tx) - (SELECT count(*) FROM tx_kept)
UNION ALL SELECT 'loan_payments', (SELECT count(*) FROM loan_payments), (SELECT count(*) FROM lp_kept),
       (SELECT count(*) FROM loan_payments) - (SELECT count(*) FROM lp), (SELECT count(*) FROM lp) - (SELECT count(*) FROM lp_kept)
