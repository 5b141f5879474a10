WITH history AS (
    SELECT change.*, lead(changed_at) OVER in_order AS valid_to,
           CASE WHEN row_number() OVER in_order > 1 THEN lag(new_value) OVER in_order
                WHEN column_name = 'status' THEN status
                WHEN column_name = 'payment_status' THEN payment_status
                ELSE shipping_status END AS old_value
    FROM (${valid_state_updates}) AS change
    JOIN order_table USING (order_id)
    WINDOW in_order AS (PARTITION BY order_id, column_name ORDER BY changed_at, update_id)
)
SELECT update_id, order_id, column_name, old_value, new_value, old_value IS DISTINCT FROM new_value AS changed,
       changed_at AS valid_from, valid_to, updated_by
FROM history
