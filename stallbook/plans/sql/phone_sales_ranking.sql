-- Every seller's totals and rank in the mobile phone category, for every month.
SELECT anio, mes, seller_id, count(*) AS cantidad_ventas, sum(quantity)::BIGINT AS cantidad_productos,
       sum(value) AS monto_total,
       row_number() OVER (
           PARTITION BY anio, mes ORDER BY sum(value) DESC NULLS FIRST, sum(quantity) DESC, seller_id
       )::INT AS ranking
FROM (${live_item_sales})
WHERE category_id IN (SELECT category_id FROM category WHERE name = 'Celulares y Smartphones')
GROUP BY anio, mes, seller_id
