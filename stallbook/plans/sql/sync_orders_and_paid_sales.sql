WITH edited AS MATERIALIZED (${apply_order_updates}), final_orders AS MATERIALIZED (
    FROM order_table ANTI JOIN edited USING (order_id)
    UNION ALL BY NAME
    SELECT edited.* EXCLUDE (total_amount, final_price), seller_id, item_id, unit_price, currency, created_at
    FROM edited JOIN order_table USING (order_id)
), starting AS (
    FROM (${paid_sales_extract}) WHERE anio IS NULL OR (anio, mes) < (2025, 9)
), ending AS (
    WITH order_table AS (FROM final_orders) SELECT * FROM (${paid_sales_extract})
)
SELECT ending.*,
       CASE WHEN starting.order_id IS NULL THEN 'added'
            WHEN starting.quantity IS DISTINCT FROM ending.quantity
                OR starting.final_price IS DISTINCT FROM ending.final_price THEN 'changed'
            ELSE 'kept' END AS change_type
FROM ending LEFT JOIN starting ON starting.order_id = ending.order_id
UNION ALL
SELECT *, 'removed' FROM starting ANTI JOIN ending USING (order_id)
