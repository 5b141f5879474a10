WITH valid AS (
    SELECT * FROM (${valid_state_updates})
    UNION
    SELECT field_update.* REPLACE (parsed_value::VARCHAR AS new_value)
    FROM field_update JOIN (${check_numeric_values}) USING (update_id, column_name)
    WHERE if(column_name = 'quantity', parsed_value >= 1, verdict IN ('ok', 'missing'))
), edits AS (
    SELECT order_id, map(list(column_name), list(new_value)) AS new,
           last(updated_by ORDER BY changed_at, update_id) AS editor
    FROM (SELECT DISTINCT ON (order_id, column_name) * FROM valid ORDER BY changed_at DESC, update_id DESC)
    GROUP BY order_id
), edited AS (
    SELECT order_id, unit_price, editor,
           if(map_contains(new, 'status'), new['status'], status) AS status,
           if(map_contains(new, 'payment_status'), new['payment_status'], payment_status) AS payment_status,
           if(map_contains(new, 'shipping_status'), new['shipping_status'], shipping_status) AS shipping_status,
           if(map_contains(new, 'quantity'), new['quantity']::INT, quantity) AS quantity,
           if(map_contains(new, 'discount'), new['discount']::DECIMAL(12, 2), discount) AS discount,
           if(map_contains(new, 'taxes'), new['taxes']::DECIMAL(12, 2), taxes) AS taxes,
           if(map_contains(new, 'shipping_cost'), new['shipping_cost']::DECIMAL(12, 2), shipping_cost) AS shipping_cost
    FROM order_table JOIN edits USING (order_id)
)
SELECT order_id, status, payment_status, shipping_status, quantity, discount, taxes, shipping_cost,
       total_amount, final_price, editor AS updated_by, TIMESTAMP '2025-09-22' AS updated_at
FROM (WITH order_table AS (FROM edited) SELECT * FROM (${valued_orders}))
