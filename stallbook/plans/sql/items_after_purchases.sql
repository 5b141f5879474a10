-- The item table as the last accepted request of each listing leaves it.
SELECT item_id, price, currency, stock_quantity AS opening_stock,
       coalesce(orders_placed, 0) AS orders_placed, coalesce(units_sold, 0) AS units_sold,
       if(orders_placed > 0, last_stock, stock_quantity) AS stock_quantity,
       if(orders_placed > 0, last_status, status) AS status,
       if(orders_placed > 0, TIMESTAMP '2025-09-22', updated_at) AS updated_at
FROM item
LEFT JOIN (
    SELECT item_id, count(*) AS orders_placed, sum(quantity)::BIGINT AS units_sold,
           last(stock_after ORDER BY turn) AS last_stock, last(status_after ORDER BY turn) AS last_status
    FROM (${purchase_decisions})
    WHERE outcome = 'accepted'
    GROUP BY item_id
) USING (item_id)
