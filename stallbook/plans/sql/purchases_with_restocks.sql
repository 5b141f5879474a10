WITH offers AS (
    SELECT DISTINCT ON (request_id)
        request_id, requested_at, request.item_id, report_id, buyer_id, request.seller_id, quantity,
        coalesce(report.item_id, item.item_id) IS NOT NULL AS is_listed, coalesce(report.price, item.price) AS price,
        coalesce(report.stock_quantity, item.stock_quantity) AS opening_stock,
        coalesce(report.status, item.status) AS opening_status
    FROM purchase_request AS request
    LEFT JOIN item ON item.item_id = request.item_id
    LEFT JOIN (FROM (${priced_reports}) WHERE stock_quantity >= 0) AS report
        ON report.item_id = request.item_id AND reported_at <= requested_at
    ORDER BY reported_at DESC, report_id DESC
), queue AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY item_id, report_id) AS lot,
           row_number() OVER (PARTITION BY item_id, report_id ORDER BY requested_at, request_id) AS turn,
           coalesce(quantity, 0) <= 0 AS bad_quantity, false AS bad_order
    FROM offers
)
SELECT request_id, outcome, if(outcome = 'accepted', price, NULL) AS unit_price, stock_after FROM (${served_queue})
