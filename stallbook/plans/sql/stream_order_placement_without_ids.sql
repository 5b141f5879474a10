WITH applied AS (
    SELECT * FROM (${valid_reports})
    QUALIFY (reported_at, report_id)
        = max((reported_at, report_id)) OVER (PARTITION BY item_id ORDER BY received_at, report_id)
), offers AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY item_id, since) AS offer_id
    FROM (
        SELECT item_id, received_at AS since, price, left(currency, 3) AS currency, stock_quantity, status
        FROM applied
        QUALIFY report_id = max(report_id) OVER (PARTITION BY item_id, received_at)
        UNION ALL
        SELECT item_id, TIMESTAMP '0001-01-01', price, currency, stock_quantity, status FROM item
    )
), queue AS MATERIALIZED (
    SELECT request.* REPLACE (offer.price AS unit_price, offer.currency AS currency), coalesce(offer_id, 0) AS lot,
           row_number() OVER (PARTITION BY offer_id ORDER BY received_at, request_id) AS turn,
           offer_id IS NOT NULL AS is_listed, stock_quantity AS opening_stock, status AS opening_status,
           quantity * price::DECIMAL(26, 2) AS goods, goods + shipping_cost + taxes - discount AS value,
           quantity <= 0 AS bad_quantity,
           quantity IS NULL OR buyer.customer_id IS NULL OR seller.customer_id IS NULL
               OR order_number IS NULL OR length(order_number) > 20
               OR order_number IN (SELECT order_number FROM order_table)
               OR row_number() OVER (PARTITION BY order_number ORDER BY received_at, request_id) > 1
               OR payment_method NOT IN ('CREDIT_CARD', 'DEBIT_CARD', 'TRANSFER')
               OR price < 0 OR length(offer.currency) > 3
               OR abs(goods) >= 1000000000000 OR abs(value) >= 1000000000000 AS bad_order
    FROM (SELECT DISTINCT * FROM purchase_request) AS request
    ASOF LEFT JOIN offers AS offer ON offer.item_id = request.item_id AND received_at >= since
    LEFT JOIN customer_account AS buyer ON buyer.customer_id = buyer_id
    LEFT JOIN customer_account AS seller ON seller.customer_id = request.seller_id
), decided AS MATERIALIZED (${served_queue}), closing AS (
    SELECT DISTINCT ON (offers.item_id) offers.item_id,
           if(turn IS NULL, stock_quantity, stock_after) AS closing_stock,
           if(turn IS NULL, status, status_after) AS closing_status
    FROM offers LEFT JOIN decided ON lot = offer_id
    ORDER BY offer_id DESC, turn DESC
), placed AS (
    SELECT request_id, unit_price, currency, TRY_CAST(value AS DECIMAL(14, 2)) AS final_price
    FROM decided
    WHERE outcome = 'accepted'
)
SELECT request_id, item_id, outcome, stock_after, placed.unit_price, placed.currency, final_price,
       closing_stock, closing_status
FROM decided LEFT JOIN placed USING (request_id) LEFT JOIN closing USING (item_id)
