SELECT ancestor_id AS category_id, anio AS order_year, currency, count(*) AS orders,
       count(*) FILTER (distance = 0) AS direct_orders, sum(quantity)::BIGINT AS units,
       count(DISTINCT seller_id) AS sellers, sum(value) AS revenue
FROM (${live_item_sales}) AS sale
JOIN (${category_closure}) ON descendant_id = sale.category_id
GROUP BY ancestor_id, anio, currency
