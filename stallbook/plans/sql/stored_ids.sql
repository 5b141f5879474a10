-- The id of every stored row, with its table.
SELECT 'customer_account' AS table_name, customer_id AS row_id FROM customer_account
UNION ALL SELECT 'address', address_id FROM address
UNION ALL SELECT 'phone', phone_id FROM phone
UNION ALL SELECT 'category', category_id FROM category
UNION ALL SELECT 'item', item_id FROM item
UNION ALL SELECT 'order_table', order_id FROM order_table
UNION ALL SELECT 'item_daily_snapshot', snapshot_id FROM item_daily_snapshot
