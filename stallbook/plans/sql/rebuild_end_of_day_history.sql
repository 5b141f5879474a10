WITH states AS (
    SELECT item_id, price, status, currency, report_id, reported_at FROM (${priced_reports}) WHERE length(currency) <= 3
    UNION ALL
    SELECT item_id, price, status, currency, NULL, TIMESTAMP '-infinity' FROM item
)
SELECT DISTINCT ON (item_id, day) item_id, day::DATE AS snapshot_date, price, status, currency, report_id
FROM states
JOIN generate_series(DATE '2025-09-15', DATE '2025-09-21', INTERVAL 1 DAY) AS days(day)
    ON reported_at < day + INTERVAL 1 DAY
ORDER BY reported_at DESC, report_id DESC
