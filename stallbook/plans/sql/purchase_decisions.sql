-- Each distinct purchase request with its listing's price and currency, its outcome and the stock that it leaves.
WITH requests AS (SELECT DISTINCT * FROM purchase_request), queue AS MATERIALIZED (
    SELECT request.* REPLACE (item.price AS unit_price, item.currency AS currency),
           dense_rank() OVER (ORDER BY request.item_id) AS lot,
           row_number() OVER (PARTITION BY request.item_id ORDER BY requested_at, request_id) AS turn,
           item.item_id IS NOT NULL AS is_listed, stock_quantity AS opening_stock, status AS opening_status,
           quantity * price::DECIMAL(26, 2) AS goods, goods + shipping_cost + taxes - discount AS value,
           quantity <= 0 AS bad_quantity,
           quantity IS NULL OR buyer.customer_id IS NULL OR seller.customer_id IS NULL
               OR order_number IS NULL OR length(order_number) > 20
               OR order_number IN (SELECT order_number FROM order_table)
               OR row_number() OVER (PARTITION BY order_number ORDER BY requested_at, request_id) > 1
               OR payment_method NOT IN ('CREDIT_CARD', 'DEBIT_CARD', 'TRANSFER')
               OR price < 0 OR length(item.currency) > 3
               OR abs(goods) >= 1000000000000 OR abs(value) >= 1000000000000 AS bad_order
    FROM requests AS request
    LEFT JOIN item ON item.item_id = request.item_id
    LEFT JOIN customer_account AS buyer ON buyer.customer_id = buyer_id
    LEFT JOIN customer_account AS seller ON seller.customer_id = request.seller_id
)
SELECT * FROM (${served_queue})
