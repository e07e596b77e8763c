-- customer-months where completed spending exceeded completed income
SELECT customer_id, full_name, month, CAST(income AS DECIMAL(15,2)) AS income, CAST(expenses AS DECIMAL(15,2)) AS expenses,
       CAST(expenses - income AS DECIMAL(15,2)) AS overspend_amount
FROM ({_customer_month_flows}) WHERE expenses > income
