-- five-factor credit score and grade per customer
WITH ph AS ({payment_history}), cu AS ({credit_utilization}), aa AS ({account_age}),
     cm AS ({credit_mix}), ra AS ({recent_activity}),
k AS (SELECT c.customer_id, c.full_name, c.email,
             coalesce(ph.payment_score, 80) AS payment_score, coalesce(cu.utilization_score, 80) AS utilization_score,
             coalesce(aa.age_score, 50) AS age_score, coalesce(cm.mix_score, 60) AS mix_score,
             coalesce(ra.activity_score, 60) AS activity_score
      FROM customers c LEFT JOIN ph USING (customer_id) LEFT JOIN cu USING (customer_id)
           LEFT JOIN aa USING (customer_id) LEFT JOIN cm USING (customer_id) LEFT JOIN ra USING (customer_id)),
s AS (SELECT *, 35 * payment_score + 30 * utilization_score + 15 * age_score + 10 * mix_score + 10 * activity_score AS kk FROM k)
SELECT customer_id, full_name, email, payment_score::INTEGER AS payment_score, utilization_score::INTEGER AS utilization_score,
       age_score::INTEGER AS age_score, mix_score::INTEGER AS mix_score, activity_score::INTEGER AS activity_score,
       CAST(kk AS DECIMAL(9,0)) / 100 AS composite_score,
       (300 + (11 * kk + 100) // 200)::INTEGER AS credit_score,
       CASE WHEN 300 + (11 * kk + 100) // 200 >= 750 THEN 'EXCELLENT' WHEN 300 + (11 * kk + 100) // 200 >= 670 THEN 'GOOD'
            WHEN 300 + (11 * kk + 100) // 200 >= 580 THEN 'FAIR' ELSE 'POOR' END AS credit_grade
FROM s
