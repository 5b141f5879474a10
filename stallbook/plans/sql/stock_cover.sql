SELECT item_id, stock_quantity, coalesce(sum(quantity) FILTER (sale.created_at >= '2025-08-18'), 0)::BIGINT AS units_28d,
       max(sale.created_at) AS last_order_at,
       if(units_28d > 0 AND stock_quantity >= 0, stock_quantity::DOUBLE * 28 / units_28d, NULL) AS days_of_cover
FROM item
LEFT JOIN (FROM order_table WHERE quantity > 0 AND created_at < '2025-09-15') AS sale USING (item_id)
WHERE item.status = 'ACTIVE' AND deleted_at IS NULL
GROUP BY item_id, stock_quantity
