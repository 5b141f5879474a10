WITH matched AS (
    SELECT DISTINCT ON (request_id)
        request_id, item_id, report_id, unit_price AS quoted_price, request.currency AS quoted_currency,
        price AS listed_price, report.currency AS listed_currency
    FROM purchase_request AS request
    JOIN item_report AS report USING (item_id)
    WHERE unit_price IS NOT NULL AND request.currency IS NOT NULL AND report.currency IS NOT NULL AND price >= 0
        AND reported_at BETWEEN requested_at - INTERVAL 1 HOUR AND requested_at
    ORDER BY reported_at DESC, report_id DESC
)
SELECT * FROM matched WHERE quoted_price <> listed_price OR quoted_currency <> listed_currency
