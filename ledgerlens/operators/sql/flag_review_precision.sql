-- flags, reviewed, confirmed and precision per rule
WITH f AS ({replace_flags}),
t(flag_type) AS (VALUES ('LARGE_TRANSACTION'), ('VELOCITY_FRAUD'), ('FOREIGN_TRANSACTION'), ('SPENDING_EXCEEDS_INCOME'), ('DORMANT_ACCOUNT_ACTIVITY')),
g AS (SELECT t.flag_type, count(f.flag_type) AS flags, count(*) FILTER (WHERE f.is_reviewed) AS reviewed,
             count(*) FILTER (WHERE f.is_confirmed_fraud) AS confirmed FROM t LEFT JOIN f USING (flag_type) GROUP BY 1)
SELECT flag_type, flags::BIGINT AS flags, reviewed::BIGINT AS reviewed, confirmed::BIGINT AS confirmed,
       CASE WHEN reviewed > 0 THEN CAST(((2 * confirmed * 10000 + reviewed) // (2 * reviewed)) / 10000 AS DECIMAL(6,4)) END AS precision
FROM g
