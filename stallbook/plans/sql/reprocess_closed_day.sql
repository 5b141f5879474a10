WITH early_reports AS MATERIALIZED (FROM item_report WHERE received_at < TIMESTAMP '2025-09-21 12:00:00'),
early_requests AS MATERIALIZED (FROM purchase_request WHERE received_at < TIMESTAMP '2025-09-21 12:00:00'),
late_requests AS MATERIALIZED (FROM purchase_request ANTI JOIN early_requests USING (request_id)),
used_numbers AS MATERIALIZED (SELECT order_number FROM order_table UNION SELECT order_number FROM early_requests),
first_merge AS MATERIALIZED (
    WITH item_report AS (FROM early_reports) SELECT * FROM (${merge_item_reports})
), first_close AS MATERIALIZED (
    WITH item AS (FROM first_merge), purchase_request AS (FROM early_requests) SELECT * FROM (${items_after_purchases})
), late_winners AS (
    FROM (SELECT DISTINCT ON (item_id) * FROM (${valid_reports}) ORDER BY reported_at DESC, report_id DESC)
    ANTI JOIN early_reports USING (report_id)
), second_merge AS MATERIALIZED (
    SELECT item_id, price, left(currency, 3) AS currency, stock_quantity, status, TIMESTAMP '2025-09-22' AS updated_at
    FROM late_winners
    UNION ALL
    SELECT item_id, price, currency, stock_quantity, status, updated_at
    FROM first_close ANTI JOIN late_winners USING (item_id)
), second_close AS MATERIALIZED (
    WITH item AS (FROM second_merge), purchase_request AS (FROM late_requests), order_table AS (FROM used_numbers)
    SELECT * FROM (${items_after_purchases})
), snapshot_versions AS (
    SELECT item_id, price, status, created_at, 0 AS turn FROM item_daily_snapshot WHERE snapshot_date = '2025-09-21'
    UNION ALL
    SELECT item_id, price, status, TIMESTAMP '2025-09-21 12:00:00', 1
    FROM (WITH item AS (FROM first_close) SELECT * FROM (${storable_items}))
    UNION ALL
    SELECT item_id, price, status, TIMESTAMP '2025-09-22', 2
    FROM (WITH item AS (FROM second_close) SELECT * FROM (${storable_items}))
), final_snapshot AS (
    SELECT item_id, last(price ORDER BY turn) AS snapshot_price, last(status ORDER BY turn) AS snapshot_status,
           first(created_at ORDER BY turn) AS snapshot_created_at
    FROM snapshot_versions
    GROUP BY item_id
)
SELECT item_id, late.price, late.currency, late.status, late.stock_quantity,
       coalesce(early.orders_placed, 0) AS first_orders, late.orders_placed AS late_orders,
       coalesce(early.units_sold, 0) + late.units_sold AS units_sold,
       snapshot_price, snapshot_status, snapshot_created_at
FROM second_close AS late LEFT JOIN first_close AS early USING (item_id) LEFT JOIN final_snapshot USING (item_id)
