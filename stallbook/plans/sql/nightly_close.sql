WITH merged AS (${merge_item_reports}), closing AS (
    WITH item AS (FROM merged) SELECT * FROM (${items_after_purchases})
)
SELECT item_id, price, currency, status, stock_quantity, orders_placed, units_sold,
       item_id IN (WITH item AS (FROM closing) SELECT item_id FROM (${storable_items}))
           OR item_id IN (SELECT item_id FROM item_daily_snapshot WHERE snapshot_date = '2025-09-21') AS in_snapshot
FROM closing
