SELECT 'category' AS table_name, 'CK_CATEGORY_LEVEL' AS rule, category_id AS row_id FROM category WHERE level < 0
UNION ALL SELECT 'item', 'CK_ITEM_PRICE', item_id FROM item WHERE price < 0
UNION ALL SELECT 'item', 'CK_ITEM_STOCK', item_id FROM item WHERE stock_quantity < 0
UNION ALL SELECT 'item', 'CK_ITEM_DATES', item_id FROM item WHERE end_date <= published_at
UNION ALL SELECT 'order_table', 'CK_ORDER_QTY', order_id FROM order_table WHERE quantity <= 0
UNION ALL SELECT 'order_table', 'CK_ORDER_PRICE', order_id FROM order_table WHERE unit_price < 0
UNION ALL SELECT 'item_daily_snapshot', 'CK_SNAPSHOT_PRICE', snapshot_id FROM item_daily_snapshot WHERE price < 0
