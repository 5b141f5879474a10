WITH flags AS (
    UNPIVOT (
        SELECT 'purchase_request' AS table_name, request_id AS row_id,
               COLUMNS(['order_number', 'buyer_id', 'seller_id', 'item_id', 'quantity']) IS NULL AS "\0"
        FROM purchase_request
        UNION ALL BY NAME
        SELECT 'item_report' AS table_name, report_id AS row_id,
               COLUMNS(['item_id', 'seller_id', 'category_id', 'title', 'price', 'currency']) IS NULL AS "\0"
        FROM item_report
    ) ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME column_name VALUE is_missing
)
SELECT DISTINCT table_name, row_id, column_name FROM flags WHERE is_missing
