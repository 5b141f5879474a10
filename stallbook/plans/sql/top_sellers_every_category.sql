WITH ranked AS (
    SELECT category_id, anio, mes, currency, seller_id, count(*) AS cantidad_ventas,
           sum(quantity)::BIGINT AS cantidad_productos, sum(value) AS monto_total,
           row_number() OVER (
               PARTITION BY category_id, anio, mes, currency
               ORDER BY sum(value) DESC NULLS FIRST, sum(quantity) DESC, seller_id
           )::INT AS ranking
    FROM (${live_item_sales})
    GROUP BY category_id, anio, mes, currency, seller_id
)
SELECT category_id, anio, mes, currency, ranking, seller_id, first_name AS nombre_vendedor,
       last_name AS apellido_vendedor, cantidad_ventas, cantidad_productos, monto_total
FROM ranked
JOIN customer_account ON customer_id = seller_id AND deleted_at IS NULL
WHERE ranking <= 5
