WITH declared (table_name, rules) AS (
    VALUES
        ('customer_account', [
            'CK_CUSTOMER_DNI', 'CK_CUSTOMER_EMAIL', 'CK_CUSTOMER_GENDER', 'UQ_CUSTOMER_EMAIL', 'UQ_CUSTOMER_DNI'
        ]),
        ('address', ['CK_ADDRESS_ZIP', 'UQ_CUSTOMER_PRIMARY_ADDRESS', 'FK_ADDRESS_CUSTOMER']),
        ('phone', [
            'CK_PHONE_TYPE', 'CK_PHONE_NUMBER', 'UQ_PHONE_CUSTOMER', 'UQ_CUSTOMER_PRIMARY_PHONE', 'FK_PHONE_CUSTOMER'
        ]),
        ('category', ['CK_CATEGORY_LEVEL', 'UQ_CATEGORY_NAME', 'FK_CATEGORY_PARENT']),
        ('item', [
            'CK_ITEM_PRICE', 'CK_ITEM_STOCK', 'CK_ITEM_STATUS', 'CK_ITEM_DATES', 'FK_ITEM_SELLER', 'FK_ITEM_CATEGORY'
        ]),
        ('order_table', [
            'CK_ORDER_QTY', 'CK_ORDER_PRICE', 'CK_ORDER_STATUS', 'CK_PAYMENT_STATUS', 'CK_SHIPPING_STATUS',
            'CK_PAYMENT_METHOD', 'UQ_ORDER_NUMBER', 'FK_ORDER_BUYER', 'FK_ORDER_SELLER', 'FK_ORDER_ITEM'
        ]),
        ('item_daily_snapshot', ['CK_SNAPSHOT_PRICE', 'CK_SNAPSHOT_STATUS', 'UQ_ITEM_SNAPSHOT_DATE', 'FK_SNAPSHOT_ITEM'])
), found AS (
    SELECT rule, row_id, 1 AS weight FROM (${check_patterns})
    UNION ALL SELECT rule, row_id, 1 FROM (${check_allowed_values})
    UNION ALL SELECT rule, row_id, 1 FROM (${check_ranges_and_dates})
    UNION ALL SELECT rule, row_id, 1 FROM (${check_unique_keys})
    UNION ALL SELECT rule, row_id, 1 FROM (${check_foreign_keys})
    UNION ALL SELECT rule, first_row_id, primary_rows FROM (${check_single_primary})
)
SELECT rule, table_name, coalesce(table_size, 0) AS rows_checked, coalesce(sum(weight), 0)::BIGINT AS violations,
       min(row_id) AS first_row_id
FROM (SELECT table_name, unnest(rules) AS rule FROM declared)
LEFT JOIN (SELECT table_name, count(*) AS table_size FROM (${stored_ids}) GROUP BY ALL) USING (table_name)
LEFT JOIN found USING (rule)
GROUP BY rule, table_name, table_size
