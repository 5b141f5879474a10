SELECT DISTINCT ON (item_id) item_id, report_id, reported_at, price, currency, stock_quantity, status,
       count(DISTINCT report_id) OVER (PARTITION BY item_id) AS reports
FROM item_report
WHERE item_id IS NOT NULL
ORDER BY reported_at DESC, report_id DESC
