-- the volatility tag, one row on a volatile day
SELECT 'High market volatility day — ' || string_agg(symbol, ', ' ORDER BY watch_order) || ' moved >1.5%' AS note
FROM ({volatile_symbols}) HAVING count(*) > 0
