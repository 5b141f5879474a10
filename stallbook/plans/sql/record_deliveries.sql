WITH notice AS (
    SELECT DISTINCT ON (order_id) *
    FROM field_update
    WHERE column_name = 'shipping_status' AND new_value = 'DELIVERED'
    ORDER BY changed_at, update_id
)
SELECT order_id, update_id, if(placed.delivered_at IS NULL, 'recorded', 'already_recorded') AS outcome,
       coalesce(placed.delivered_at, changed_at) AS delivered_at,
       if(outcome = 'recorded', notice.updated_by, placed.updated_by) AS updated_by,
       if(outcome = 'recorded', TIMESTAMP '2025-09-22', placed.updated_at) AS updated_at
FROM order_table AS placed JOIN notice USING (order_id)
