-- stock trades as ledger postings
SELECT trade_id, account_id, CASE WHEN side = 'BUY' THEN 'Investments' ELSE 'Dividends' END AS category_name,
       CASE WHEN side = 'BUY' THEN 'DEBIT' ELSE 'CREDIT' END AS txn_type, traded_at AS txn_date,
       CAST(round(qty * price, 2) AS DECIMAL(15,2)) AS amount,
       side || ' ' || CASE WHEN qty = trunc(qty) THEN CAST(trunc(qty) AS BIGINT)::VARCHAR || '.0' ELSE rtrim(CAST(qty AS VARCHAR), '0') END
            || ' shares of ' || symbol || ' @ $' || CAST(round(price, 2) AS DECIMAL(18,2))::VARCHAR AS description,
       merchant_name, 'New York' AS merchant_city, 'US' AS merchant_country, 'ONLINE' AS channel, 'COMPLETED' AS status
FROM ({_posted}) WHERE asset_class = 'STOCK'
