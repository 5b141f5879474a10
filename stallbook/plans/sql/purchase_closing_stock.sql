SELECT item_id, opening_stock, units_sold, stock_quantity, status, updated_at FROM (${items_after_purchases})
