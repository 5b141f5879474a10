WITH contacts (rule, row_id, customer_id) AS (
    SELECT 'UQ_CUSTOMER_PRIMARY_ADDRESS', address_id, customer_id FROM address WHERE is_primary AND deleted_at IS NULL
    UNION ALL
    SELECT 'UQ_CUSTOMER_PRIMARY_PHONE', phone_id, customer_id FROM phone WHERE is_primary AND deleted_at IS NULL
)
SELECT rule, customer_id, count(*) AS primary_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM contacts
GROUP BY ALL
HAVING primary_rows > 1
