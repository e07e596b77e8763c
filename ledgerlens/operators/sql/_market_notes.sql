-- candidate notes per posting: stored, stock, coin and volatility
WITH p AS ({_postings}), sq AS ({_stock_notes}), cs AS ({_coin_notes}), vol AS ({_volatility_tag})
SELECT p.transaction_id, p.market_notes AS stored, sq.note AS stock_note, cs.note AS coin_note,
       CASE WHEN p.txn_type = 'DEBIT' AND CAST(p.amount AS DECIMAL(15,2)) > 500
                 AND CAST(p.txn_date AT TIME ZONE 'UTC' AS DATE) = DATE '2025-01-01' THEN (SELECT note FROM vol) END AS vol_note
FROM p LEFT JOIN sq ON sq.merchant_name = p.merchant_name LEFT JOIN cs ON cs.merchant_name = p.merchant_name
