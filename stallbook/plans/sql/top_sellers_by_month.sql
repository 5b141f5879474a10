SELECT mes, anio, first_name AS nombre_vendedor, last_name AS apellido_vendedor,
       cantidad_ventas, cantidad_productos, monto_total
FROM (${phone_sales_ranking})
JOIN customer_account ON customer_id = seller_id AND deleted_at IS NULL
WHERE anio = 2020 AND ranking <= 5
ORDER BY mes, ranking
