-- recomputed flags with review status from the latest analyst verdict per natural key
WITH f AS ({fraud_flags}),
r AS (SELECT flag_type, transaction_id, account_id, flag_month, is_confirmed_fraud,
             row_number() OVER (PARTITION BY flag_type,
                                CASE WHEN flag_type = 'SPENDING_EXCEEDS_INCOME' THEN NULL ELSE transaction_id END,
                                CASE WHEN flag_type = 'SPENDING_EXCEEDS_INCOME' THEN account_id END,
                                CASE WHEN flag_type = 'SPENDING_EXCEEDS_INCOME' THEN flag_month END
                                ORDER BY reviewed_at DESC, review_id DESC) AS rn
      FROM flag_reviews)
SELECT f.flag_id, f.flag_type, f.transaction_id, f.account_id, f.customer_id, f.flag_month, f.severity, f.description, f.flagged_at,
       (r.flag_type IS NOT NULL) AS is_reviewed, coalesce(r.is_confirmed_fraud = 1, false) AS is_confirmed_fraud
FROM f LEFT JOIN r ON r.rn = 1 AND r.flag_type = f.flag_type AND (
     (f.flag_type = 'SPENDING_EXCEEDS_INCOME' AND r.account_id = f.account_id AND r.flag_month = f.flag_month)
  OR (f.flag_type <> 'SPENDING_EXCEEDS_INCOME' AND r.transaction_id = f.transaction_id))
