SELECT coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS order_month, count(*) AS orders,
       count(DISTINCT seller_id) AS sellers, sum(quantity)::BIGINT AS units,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM order_table
GROUP BY ALL
