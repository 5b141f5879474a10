-- One row per stored row and foreign key, with the table and id that it refers to.
SELECT 'address' AS table_name, 'FK_ADDRESS_CUSTOMER' AS rule, address_id AS row_id,
       'customer_account' AS parent_table, customer_id AS parent_id
FROM address
UNION ALL SELECT 'phone', 'FK_PHONE_CUSTOMER', phone_id, 'customer_account', customer_id FROM phone
UNION ALL SELECT 'category', 'FK_CATEGORY_PARENT', category_id, 'category', parent_id FROM category
UNION ALL SELECT 'item', 'FK_ITEM_SELLER', item_id, 'customer_account', seller_id FROM item
UNION ALL SELECT 'item', 'FK_ITEM_CATEGORY', item_id, 'category', category_id FROM item
UNION ALL SELECT 'order_table', 'FK_ORDER_BUYER', order_id, 'customer_account', buyer_id FROM order_table
UNION ALL SELECT 'order_table', 'FK_ORDER_SELLER', order_id, 'customer_account', seller_id FROM order_table
UNION ALL SELECT 'order_table', 'FK_ORDER_ITEM', order_id, 'item', item_id FROM order_table
UNION ALL SELECT 'item_daily_snapshot', 'FK_SNAPSHOT_ITEM', snapshot_id, 'item', item_id FROM item_daily_snapshot
