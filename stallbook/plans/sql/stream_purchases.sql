WITH queue AS MATERIALIZED (
    SELECT request_id, request.item_id, buyer_id, request.seller_id, quantity, price, item.currency,
           dense_rank() OVER (ORDER BY request.item_id) AS lot,
           row_number() OVER (PARTITION BY request.item_id ORDER BY received_at, request_id) AS turn,
           item.item_id IS NOT NULL AS is_listed, stock_quantity AS opening_stock, status AS opening_status,
           coalesce(quantity, 0) <= 0 AS bad_quantity, false AS bad_order
    FROM (SELECT DISTINCT * FROM purchase_request) AS request
    LEFT JOIN item ON item.item_id = request.item_id
)
SELECT request_id, item_id, outcome, stock_after, if(outcome = 'accepted', price, NULL) AS unit_price,
       if(outcome = 'accepted', currency, NULL) AS currency
FROM (${served_queue})
