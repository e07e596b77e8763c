-- Balance before each month = stored balance less everything posted from that month on.
WITH p AS (
  SELECT DISTINCT transaction_id, account_id, txn_type, CAST(amount AS DECIMAL(15,2)) AS amount,
         date_trunc('month', txn_date AT TIME ZONE 'UTC') AS m
  FROM txns WHERE status = 'COMPLETED' AND txn_type IN ('CREDIT', 'DEBIT') AND txn_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
firsts AS (SELECT account_id, min(m) AS f FROM p GROUP BY 1),
months AS (SELECT account_id, unnest(generate_series(f, TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS m FROM firsts)
SELECT a.account_id, strftime(g.m, '%Y-%m') AS month,
  CAST(a.balance AS DECIMAL(15,2)) - (SELECT coalesce(sum(CASE WHEN txn_type = 'CREDIT' THEN amount ELSE -amount END), 0)
                                      FROM p WHERE p.account_id = a.account_id AND p.m >= g.m) AS opening_balance,
  (SELECT coalesce(sum(amount), 0) FROM p WHERE p.account_id = a.account_id AND p.m = g.m AND txn_type = 'CREDIT') AS money_in,
  (SELECT coalesce(sum(amount), 0) FROM p WHERE p.account_id = a.account_id AND p.m = g.m AND txn_type = 'DEBIT') AS money_out,
  (SELECT count(*) FROM p WHERE p.account_id = a.account_id AND p.m = g.m) AS postings,
  CAST(a.balance AS DECIMAL(15,2)) - (SELECT coalesce(sum(CASE WHEN txn_type = 'CREDIT' THEN amount ELSE -amount END), 0)
                                      FROM p WHERE p.account_id = a.account_id AND p.m > g.m) AS closing_balance
FROM accounts a JOIN months g USING (account_id)
