SELECT DISTINCT ON (item_id, snapshot_date)
    item_id, reported_at::DATE AS snapshot_date, price, status, currency, report_id,
    min(price) OVER that_day AS low_price, max(price) OVER that_day AS high_price
FROM (${priced_reports})
WHERE length(currency) <= 3
WINDOW that_day AS (PARTITION BY item_id, reported_at::DATE)
ORDER BY reported_at DESC, report_id DESC
