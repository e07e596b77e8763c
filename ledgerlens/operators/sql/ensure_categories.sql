-- categories with the four trade categories created when missing
WITH w(pos, category_name, category_type) AS (VALUES (1, 'Investments', 'EXPENSE'), (2, 'Dividends', 'INCOME'),
                                               (3, 'Crypto', 'EXPENSE'), (4, 'Crypto Sale', 'INCOME')),
m AS (SELECT * FROM w WHERE category_name NOT IN (SELECT category_name FROM categories))
SELECT category_id, category_name, category_type FROM categories
UNION ALL
SELECT (SELECT max(category_id) FROM categories) + row_number() OVER (ORDER BY pos), category_name, category_type FROM m
