-- The true numbers that approx_rolling_buyers estimates.
WITH purchases AS (SELECT created_at::DATE AS day, buyer_id FROM order_table)
SELECT order_date, count(*) AS orders_30d, count(DISTINCT buyer_id) AS buyers_30d
FROM (SELECT DISTINCT day AS order_date FROM purchases)
JOIN purchases ON day BETWEEN order_date - 29 AND order_date
GROUP BY ALL
