-- ledger postings with repeated deliveries of a transaction_id removed
SELECT * FROM txns QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1
