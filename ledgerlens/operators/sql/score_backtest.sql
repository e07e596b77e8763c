-- Every factor of the credit score stated per date and customer, from rows as they stood on that date.
WITH cuts AS (SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS c),
people AS (SELECT c, customer_id, CAST(credit_limit AS DECIMAL(15,2)) AS credit_limit FROM customers, cuts
           WHERE joined_date IS NULL OR joined_date < c),
p AS (SELECT DISTINCT transaction_id, account_id, txn_type, CAST(amount AS DECIMAL(15,2)) AS amount, txn_date AT TIME ZONE 'UTC' AS d
      FROM txns WHERE status = 'COMPLETED' AND txn_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
later AS (SELECT c, account_id, sum(CASE txn_type WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount END) AS flow
          FROM p JOIN cuts ON d >= c GROUP BY 1, 2),
a AS (SELECT c, account_id, customer_id, account_type, opened_date, CAST(balance AS DECIMAL(15,2)) - coalesce(flow, 0) AS balance
      FROM accounts JOIN cuts ON opened_date IS NULL OR opened_date < c LEFT JOIN later USING (c, account_id)),
dues AS (SELECT c, account_id, CASE WHEN status IN ('PAID', 'PARTIAL') AND paid_date >= c THEN 'OVERDUE' ELSE status END AS status,
                CASE WHEN days_late IS NOT NULL THEN least(days_late, date_diff('day', due_date, CAST(c AS DATE))) END AS late
         FROM loan_payments JOIN cuts ON due_date < c),
payment AS (SELECT c, customer_id, greatest(0, 100 - sum(CASE status WHEN 'OVERDUE' THEN 25 WHEN 'PARTIAL' THEN 10 ELSE 0 END
                     + CASE WHEN late >= 60 THEN 30 WHEN late >= 30 THEN 15 WHEN late >= 1 THEN 5 ELSE 0 END)) AS score
            FROM a LEFT JOIN dues USING (c, account_id) GROUP BY 1, 2),
activity AS (SELECT c, customer_id, count(transaction_id) AS n, coalesce(sum(amount) FILTER (txn_type = 'DEBIT'), 0) AS debits,
                    coalesce(sum(amount) FILTER (txn_type = 'CREDIT'), 0) AS credits
             FROM a LEFT JOIN p ON p.account_id = a.account_id AND d < c AND d >= c - INTERVAL 90 DAY GROUP BY 1, 2),
held AS (SELECT c, customer_id, min(opened_date) AS oldest, count(DISTINCT account_type) AS types,
                coalesce(sum(abs(balance)) FILTER (account_type = 'CREDIT'), 0) AS used,
                coalesce(sum(credit_limit) FILTER (account_type = 'CREDIT'), 0) AS lim
         FROM a JOIN people USING (c, customer_id) GROUP BY 1, 2),
k AS (SELECT c, customer_id, 35 * coalesce(payment.score, 80)
        + 30 * CASE WHEN held.c IS NULL OR lim = 0 THEN 80 WHEN used * 100 <= lim * 10 THEN 100 WHEN used * 100 <= lim * 30 THEN 85
                    WHEN used * 100 <= lim * 50 THEN 65 WHEN used * 100 <= lim * 70 THEN 45 ELSE 20 END
        + 15 * CASE WHEN held.c IS NULL THEN 50 WHEN oldest IS NULL THEN 25 WHEN days >= 7 * 365.25 THEN 100
                    WHEN days >= 5 * 365.25 THEN 85 WHEN days >= 3 * 365.25 THEN 70 WHEN days >= 365.25 THEN 50 ELSE 25 END
        + 10 * CASE WHEN held.c IS NULL THEN 60 WHEN types >= 4 THEN 100 WHEN types = 3 THEN 80 WHEN types = 2 THEN 60 ELSE 40 END
        + 10 * CASE WHEN held.c IS NULL THEN 60 WHEN n = 0 THEN 50 WHEN credits = 0 THEN 40
                    WHEN credits > 0 AND debits <= credits * 0.6 OR credits < 0 AND debits >= credits * 0.6 THEN 100
                    WHEN credits > 0 AND debits <= credits * 0.8 OR credits < 0 AND debits >= credits * 0.8 THEN 85
                    WHEN credits > 0 AND debits <= credits OR credits < 0 AND debits >= credits THEN 65 ELSE 40 END AS k
      FROM people LEFT JOIN (SELECT *, date_diff('day', oldest, CAST(c AS DATE)) AS days FROM held) AS held USING (c, customer_id)
           LEFT JOIN payment USING (c, customer_id) LEFT JOIN activity USING (c, customer_id)),
after AS (SELECT c, customer_id, count(*) AS due, count(*) FILTER (status IN ('OVERDUE', 'PARTIAL') OR days_late > 0) AS missed
          FROM a JOIN loan_payments l ON l.account_id = a.account_id AND due_date >= c AND due_date < c + INTERVAL 3 MONTH GROUP BY 1, 2),
scored AS (SELECT *, CAST(300 + (11 * k + 100) // 200 AS INTEGER) AS credit_score FROM k)
SELECT c AT TIME ZONE 'UTC' AS cut_off, customer_id, credit_score,
       CASE WHEN credit_score >= 750 THEN 'EXCELLENT' WHEN credit_score >= 670 THEN 'GOOD' WHEN credit_score >= 580 THEN 'FAIR'
            ELSE 'POOR' END AS credit_grade,
       CASE WHEN c <= TIMESTAMP '2024-10-01' THEN coalesce(due, 0) END AS due_after,
       CASE WHEN c <= TIMESTAMP '2024-10-01' THEN coalesce(missed, 0) END AS missed_after
FROM scored LEFT JOIN after USING (c, customer_id)
