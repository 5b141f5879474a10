SELECT category_id, today.snapshot_date, count(*) AS items, count(*) FILTER (today.price > base.price) AS dearer,
       count(*) FILTER (today.price < base.price) AS cheaper,
       100 * geomean(today.price::DOUBLE / base.price::DOUBLE) AS price_index
FROM item_daily_snapshot AS today
JOIN item_daily_snapshot AS base USING (item_id, currency)
JOIN item USING (item_id)
WHERE base.snapshot_date = '2025-09-01' AND today.snapshot_date >= '2025-09-01' AND today.price > 0 AND base.price > 0
GROUP BY ALL
