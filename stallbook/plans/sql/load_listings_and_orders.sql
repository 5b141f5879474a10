SELECT 'order_table' AS table_name, order_id AS row_id, status, NULL::INT AS stock_quantity, discount, taxes,
       shipping_cost, final_price, payment_status, shipping_status, payment_method, created_at, updated_at
FROM (${valued_orders})
UNION ALL BY NAME
SELECT 'item' AS table_name, item_id AS row_id, status, stock_quantity, created_at, updated_at FROM item
