WITH messages (table_name, row_id, received_at) AS (
    SELECT 'purchase_request', request_id, received_at FROM purchase_request
    UNION ALL SELECT 'item_report', report_id, received_at FROM item_report
    UNION ALL SELECT 'field_update', update_id, received_at FROM field_update
    UNION ALL SELECT 'delete_request', delete_id, received_at FROM delete_request
    UNION ALL SELECT 'signup', signup_id, received_at FROM signup
)
SELECT table_name, row_id, count(*) AS copies, min(received_at) AS received_at
FROM messages
GROUP BY ALL
HAVING copies > 1
