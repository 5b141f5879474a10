WITH texts AS (
    SELECT 'customer_account' AS table_name, customer_id AS row_id, unnest([
        ('first_name', 50, first_name), ('last_name', 50, last_name), ('dni', 10, dni), ('gender', 10, gender),
        ('email', 254, email), ('updated_by', 50, updated_by)
    ]) AS entry FROM customer_account
    UNION ALL SELECT 'address', address_id, unnest([
        ('street', 30, street), ('number', 20, number), ('apartment', 20, apartment), ('city', 30, city),
        ('state', 50, state), ('country', 30, country), ('zip_code', 10, zip_code), ('updated_by', 50, updated_by)
    ]) FROM address
    UNION ALL SELECT 'phone', phone_id, unnest([
        ('phone_number', 20, phone_number), ('country_code', 5, country_code), ('area_code', 5, area_code),
        ('type', 20, type), ('updated_by', 50, updated_by)
    ]) FROM phone
    UNION ALL SELECT 'category', category_id, unnest([
        ('name', 60, name), ('description', 255, description), ('updated_by', 50, updated_by)
    ]) FROM category
    UNION ALL SELECT 'item', item_id, unnest([
        ('title', 255, title), ('currency', 3, currency), ('status', 20, status), ('updated_by', 50, updated_by)
    ]) FROM item
    UNION ALL SELECT 'order_table', order_id, unnest([
        ('order_number', 20, order_number), ('currency', 3, currency), ('status', 20, status),
        ('payment_status', 20, payment_status), ('shipping_status', 20, shipping_status),
        ('payment_method', 20, payment_method), ('updated_by', 50, updated_by)
    ]) FROM order_table
    UNION ALL SELECT 'item_daily_snapshot', snapshot_id, unnest([
        ('status', 20, status), ('currency', 3, currency)
    ]) FROM item_daily_snapshot
)
SELECT table_name, row_id, entry[1] AS column_name, entry[2] AS max_length,
       length(rtrim(entry[3], ' '))::INT AS actual_length
FROM texts
WHERE actual_length > max_length
