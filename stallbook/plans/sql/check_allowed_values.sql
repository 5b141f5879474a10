WITH choices (table_name, rule, row_id, bad_value, allowed) AS (
    SELECT 'customer_account', 'CK_CUSTOMER_GENDER', customer_id, gender, ['M', 'F', 'OTHER'] FROM customer_account
    UNION ALL
    SELECT 'phone', 'CK_PHONE_TYPE', phone_id, type, ['MOBILE', 'HOME', 'WORK'] FROM phone
    UNION ALL
    SELECT 'item', 'CK_ITEM_STATUS', item_id, status, ['DRAFT', 'ACTIVE', 'INACTIVE', 'SOLD_OUT', 'DELETED'] FROM item
    UNION ALL
    SELECT 'item_daily_snapshot', 'CK_SNAPSHOT_STATUS', snapshot_id, status,
           ['DRAFT', 'ACTIVE', 'INACTIVE', 'SOLD', 'DELETED']
    FROM item_daily_snapshot
    UNION ALL
    SELECT 'order_table', 'CK_ORDER_STATUS', order_id, status,
           ['CREATED', 'PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'RETURNED', 'CANCELLED', 'COMPLETED']
    FROM order_table
    UNION ALL
    SELECT 'order_table', 'CK_PAYMENT_STATUS', order_id, payment_status,
           ['PENDING', 'PROCESSING', 'PAID', 'FAILED', 'REFUNDED']
    FROM order_table
    UNION ALL
    SELECT 'order_table', 'CK_SHIPPING_STATUS', order_id, shipping_status,
           ['PENDING', 'PREPARING', 'IN_TRANSIT', 'DELIVERED', 'CANCELLED', 'RETURNED']
    FROM order_table
    UNION ALL
    SELECT 'order_table', 'CK_PAYMENT_METHOD', order_id, payment_method, ['CREDIT_CARD', 'DEBIT_CARD', 'TRANSFER']
    FROM order_table
)
SELECT * EXCLUDE (allowed) FROM choices WHERE NOT list_contains(allowed, bad_value)
