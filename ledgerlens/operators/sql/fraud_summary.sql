-- per-customer flag counts and risk level
WITH f AS ({fraud_flags}),
g AS (SELECT c.customer_id, c.full_name, count(f.flag_type) AS total_flags,
             count(*) FILTER (WHERE f.severity = 'CRITICAL') AS critical_flags,
             count(*) FILTER (WHERE f.severity = 'HIGH') AS high_flags,
             count(*) FILTER (WHERE f.severity = 'MEDIUM') AS medium_flags,
             count(*) FILTER (WHERE f.severity = 'LOW') AS low_flags,
             string_agg(DISTINCT f.flag_type, ',' ORDER BY f.flag_type) AS flag_types
      FROM customers c LEFT JOIN f ON f.customer_id = c.customer_id GROUP BY c.customer_id, c.full_name)
SELECT customer_id, full_name, total_flags::BIGINT AS total_flags, critical_flags::BIGINT AS critical_flags,
       high_flags::BIGINT AS high_flags, medium_flags::BIGINT AS medium_flags, low_flags::BIGINT AS low_flags, flag_types,
       CASE WHEN critical_flags > 0 THEN 'CRITICAL RISK' WHEN high_flags >= 2 THEN 'HIGH RISK'
            WHEN high_flags = 1 THEN 'MEDIUM RISK' WHEN total_flags > 0 THEN 'LOW RISK' ELSE 'CLEAN' END AS risk_level
FROM g
