-- coin note per watched exchange name
SELECT i.merchant_name, arg_min(s.coin || ' live spot: $' || format('{:,.2f}', CAST(round(s.price, 2) AS DOUBLE)) || ' USD', i.watch_order) AS note
FROM instruments i JOIN ({_latest_spots}) s ON s.coin = i.symbol WHERE i.asset_class = 'CRYPTO' GROUP BY 1
