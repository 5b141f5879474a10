SELECT order_id, currency, total_amount, final_price,
       (abs(goods) >= 1000000000000 OR abs(value) >= 1000000000000) IS TRUE AS overflow
FROM (${valued_orders})
