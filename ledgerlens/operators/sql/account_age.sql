-- oldest and newest openings, years since the oldest, age score
WITH g AS (
  SELECT customer_id, min(opened_date) AS oldest_account, max(opened_date) AS newest_account, count(*) AS total_accounts,
         epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(CAST(min(opened_date) AS TIMESTAMP)) AS us
  FROM accounts GROUP BY customer_id)
SELECT customer_id, oldest_account, newest_account,
       CAST((sign(us) * ((2 * abs(us) * 10 + 31557600000000) // (2 * 31557600000000))) / 10 AS DECIMAL(6,1)) AS years_oldest,
       total_accounts::BIGINT AS total_accounts,
       (CASE WHEN us IS NULL THEN 25 WHEN us >= 7 * 31557600000000 THEN 100 WHEN us >= 5 * 31557600000000 THEN 85
             WHEN us >= 3 * 31557600000000 THEN 70 WHEN us >= 31557600000000 THEN 50 ELSE 25 END)::INTEGER AS age_score
FROM g
