WITH levels AS (
    SELECT coalesce(year(created_at)::VARCHAR, 'UNKNOWN') AS order_year, coalesce(COLUMNS('status'), 'UNKNOWN') AS "\0",
           quantity, buyer_id
    FROM order_table
)
SELECT depth::INT AS depth, if(depth >= 1, order_year, 'ALL') AS order_year, if(depth >= 2, status, 'ALL') AS status,
       if(depth >= 3, payment_status, 'ALL') AS payment_status, if(depth >= 4, shipping_status, 'ALL') AS shipping_status,
       count(*) AS orders, sum(quantity)::BIGINT AS units, count(DISTINCT buyer_id) AS buyers
FROM (SELECT *, unnest(range(5)) AS depth FROM levels)
GROUP BY 1, 2, 3, 4, 5
