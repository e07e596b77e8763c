-- run-log counts of one market run: postings per feed, and notes newly written on the ledger holding them
WITH ps AS ({post_stock_trades}), pc AS ({post_crypto_trades}), n AS ({_market_notes}),
sq AS ({_stock_notes}), cs AS ({_coin_notes}), vol AS ({_volatility_tag}),
posted AS (SELECT merchant_name, txn_type, amount, txn_date FROM ps UNION ALL SELECT merchant_name, txn_type, amount, txn_date FROM pc),
posted_notes AS (SELECT coalesce(sq.note, cs.note,
                        CASE WHEN posted.txn_type = 'DEBIT' AND posted.amount > 500
                             AND CAST(posted.txn_date AT TIME ZONE 'UTC' AS DATE) = DATE '2025-01-01' THEN (SELECT note FROM vol) END) AS note
                 FROM posted LEFT JOIN sq ON sq.merchant_name = posted.merchant_name LEFT JOIN cs ON cs.merchant_name = posted.merchant_name)
SELECT 'Stock quotes feed' AS data_source, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS run_time, (SELECT count(*) FROM ps)::BIGINT AS records_added,
       0::BIGINT AS records_enriched, 'stock trades posted from landed orders' AS notes
UNION ALL SELECT 'Coin spot feed', TIMESTAMPTZ '2025-01-01 00:00:00+00', (SELECT count(*) FROM pc), 0,
       'crypto trades posted from landed orders'
UNION ALL SELECT 'Enrichment', TIMESTAMPTZ '2025-01-01 00:00:00+00', 0,
       (SELECT count(*) FROM n WHERE stored IS NULL AND coalesce(stock_note, coin_note, vol_note) IS NOT NULL)
       + (SELECT count(*) FROM posted_notes WHERE note IS NOT NULL), 'stock, coin and volatility notes'
