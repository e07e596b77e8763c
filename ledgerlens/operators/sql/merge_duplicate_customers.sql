-- Reach every record over matches, however long the chain, and keep the lowest id.
WITH RECURSIVE c AS (
  SELECT customer_id, nullif(lower(trim(email, ' ')), '') AS email, date_of_birth,
         nullif(lower(regexp_replace(trim(full_name, ' '), ' +', ' ', 'g')), '') AS name FROM customers),
matches AS (
  SELECT a.customer_id AS a, b.customer_id AS b FROM c a JOIN c b ON a.email = b.email
  UNION SELECT a.customer_id, b.customer_id FROM c a JOIN c b ON a.date_of_birth = b.date_of_birth AND a.name = b.name),
reached AS (
  SELECT customer_id AS a, customer_id AS b FROM c
  UNION SELECT r.a, m.b FROM reached r JOIN matches m ON r.b = m.a),
kept AS (SELECT a AS customer_id, min(b) AS kept_customer_id FROM reached GROUP BY 1)
SELECT customer_id, kept_customer_id, count(*) OVER (PARTITION BY kept_customer_id) AS person_records FROM kept
