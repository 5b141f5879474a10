-- Each distinct row whose removal was requested, stored or not.
SELECT DISTINCT *
FROM (
    SELECT unnest(['customer_account', 'address', 'phone', 'item', 'category']) AS table_name,
           unnest([customer_id, address_id, phone_id, item_id, category_id]) AS row_id
    FROM delete_request
    WHERE operation = 'HARD_DELETE'
)
WHERE row_id IS NOT NULL
