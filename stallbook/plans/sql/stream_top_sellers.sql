SELECT anio, mes, ranking, seller_id, cantidad_ventas, cantidad_productos, monto_total
FROM (${phone_sales_ranking})
WHERE ranking <= 5
