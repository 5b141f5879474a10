WITH failures AS (
    SELECT 'NOT_NULL_STATUS' AS rule, count(*) AS failing_items, min(item_id) AS first_item_id
    FROM item WHERE status IS NULL
    UNION ALL
    SELECT 'CK_SNAPSHOT_STATUS', count(*), min(item_id)
    FROM item WHERE status NOT IN ('DRAFT', 'ACTIVE', 'INACTIVE', 'SOLD', 'DELETED')
    UNION ALL
    SELECT 'CK_SNAPSHOT_PRICE', count(*), min(item_id) FROM item WHERE price < 0
    UNION ALL
    SELECT 'LENGTH_CURRENCY', count(*), min(item_id) FROM item WHERE length(rtrim(currency, ' ')) > 3
), additions AS (
    FROM item ANTI JOIN (FROM item_daily_snapshot WHERE snapshot_date = '2025-09-15') USING (item_id)
)
SELECT rule, DATE '2025-09-15' AS snapshot_date, failing_items, first_item_id,
       sum(failing_items) OVER () = 0 AS published,
       (SELECT count(*) FROM item_daily_snapshot) + if(published, (SELECT count(*) FROM additions), 0) AS stored_rows
FROM failures
