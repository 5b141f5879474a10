WITH texts (table_name, rule, row_id, bad_value, pattern) AS (
    SELECT 'customer_account', 'CK_CUSTOMER_DNI', customer_id, dni, '[0-9]{7,8}' FROM customer_account
    UNION ALL
    SELECT 'customer_account', 'CK_CUSTOMER_EMAIL', customer_id, email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'
    FROM customer_account
    UNION ALL
    SELECT 'address', 'CK_ADDRESS_ZIP', address_id, zip_code, '[0-9]{4,10}' FROM address
    UNION ALL
    SELECT 'phone', 'CK_PHONE_NUMBER', phone_id, phone_number, '[0-9]{8,15}' FROM phone
)
SELECT * EXCLUDE (pattern) FROM texts WHERE bad_value NOT SIMILAR TO pattern
