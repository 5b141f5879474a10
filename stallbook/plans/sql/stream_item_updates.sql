WITH winners AS (
    SELECT DISTINCT ON (item_id) *
    FROM item_report SEMI JOIN item USING (item_id)
    WHERE price >= 0 AND length(currency) <= 3 AND coalesce(stock_quantity, 0) >= 0
        AND (status IS NULL OR status IN ('DRAFT', 'ACTIVE', 'INACTIVE', 'SOLD_OUT', 'DELETED'))
    ORDER BY reported_at DESC, report_id DESC
)
SELECT item_id, price, currency, stock_quantity, status, updated_by, TIMESTAMP '2025-09-22' AS updated_at, report_id
FROM winners
UNION ALL
SELECT item_id, price, currency, stock_quantity, status, updated_by, updated_at, NULL
FROM item ANTI JOIN winners USING (item_id)
