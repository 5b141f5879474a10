SELECT order_id, year(created_at)::INT AS anio, month(created_at)::INT AS mes,
       seller_id, item_id, quantity, currency, final_price
FROM (${paid_orders})
