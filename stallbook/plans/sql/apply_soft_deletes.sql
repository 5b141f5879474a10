WITH named AS (
    SELECT *, unnest(['customer_account', 'address', 'phone', 'item']) AS table_name,
           unnest([customer_id, address_id, phone_id, item_id]) AS row_id
    FROM delete_request
    WHERE operation IN ('SOFT_DELETE', 'RESTORE')
), winners AS (
    SELECT DISTINCT ON (table_name, row_id) table_name, row_id, operation, requested_at
    FROM named
    WHERE row_id IS NOT NULL
    ORDER BY requested_at DESC, delete_id DESC
), stored (table_name, row_id, deleted_at, updated_at, primary_of) AS (
    SELECT 'customer_account', customer_id, deleted_at, updated_at, NULL FROM customer_account
    UNION ALL SELECT 'address', address_id, deleted_at, updated_at, if(is_primary, customer_id, NULL) FROM address
    UNION ALL SELECT 'phone', phone_id, deleted_at, updated_at, if(is_primary, customer_id, NULL) FROM phone
    UNION ALL SELECT 'item', item_id, deleted_at, updated_at, NULL FROM item
), joined AS (
    SELECT *, stored.row_id IS NOT NULL AS is_stored FROM stored FULL JOIN winners USING (table_name, row_id)
), decided AS (
    SELECT *, CASE
        WHEN NOT is_stored THEN 'not_found'
        WHEN (operation = 'SOFT_DELETE') = (deleted_at IS NOT NULL) THEN 'unchanged'
        WHEN operation = 'SOFT_DELETE' THEN 'deleted'
        WHEN EXISTS (
            FROM joined
            WHERE table_name = this.table_name AND primary_of = this.primary_of AND row_id <> this.row_id
                AND (deleted_at IS NULL OR (row_id < this.row_id AND operation = 'RESTORE'))
        ) THEN 'refused'
        ELSE 'restored'
    END AS outcome
    FROM joined AS this
    WHERE operation IS NOT NULL
)
SELECT table_name, row_id, outcome,
       CASE outcome WHEN 'deleted' THEN requested_at WHEN 'restored' THEN NULL ELSE deleted_at END AS deleted_at,
       if(outcome IN ('deleted', 'restored'), TIMESTAMP '2025-09-22', updated_at) AS updated_at
FROM decided
