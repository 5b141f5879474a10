WITH keyed (table_name, rule, row_id, owner_id, value) AS (
    SELECT 'customer_account', 'UQ_CUSTOMER_EMAIL', customer_id, NULL, email FROM customer_account
    UNION ALL SELECT 'customer_account', 'UQ_CUSTOMER_DNI', customer_id, NULL, dni FROM customer_account
    UNION ALL SELECT 'phone', 'UQ_PHONE_CUSTOMER', phone_id, customer_id, phone_number FROM phone
    UNION ALL SELECT 'category', 'UQ_CATEGORY_NAME', category_id, NULL, name FROM category
    UNION ALL SELECT 'order_table', 'UQ_ORDER_NUMBER', order_id, NULL, order_number FROM order_table
    UNION ALL
    SELECT 'item_daily_snapshot', 'UQ_ITEM_SNAPSHOT_DATE', snapshot_id, item_id, snapshot_date::VARCHAR
    FROM item_daily_snapshot
)
SELECT table_name, rule, row_id, count(*) OVER same AS group_size, min(row_id) OVER same AS first_row_id
FROM keyed
WINDOW same AS (PARTITION BY rule, owner_id, value)
QUALIFY group_size > 1
