WITH winners AS (
    SELECT DISTINCT ON (item_id) * FROM (${valid_reports}) ORDER BY reported_at DESC, report_id DESC
)
SELECT item_id, seller_id, category_id, left(title, 255) AS title, price, left(currency, 3) AS currency, stock_quantity,
       status, if(is_stored, created_at, TIMESTAMP '2025-09-22') AS created_at, TIMESTAMP '2025-09-22' AS updated_at,
       updated_by, deleted_at, if(is_stored, 'updated', 'inserted') AS action
FROM winners
LEFT JOIN (SELECT item_id, created_at, deleted_at, true AS is_stored FROM item) USING (item_id)
UNION ALL
SELECT item_id, seller_id, category_id, title, price, currency, stock_quantity,
       status, created_at, updated_at, updated_by, deleted_at, 'kept'
FROM item ANTI JOIN winners USING (item_id)
