-- Serves a table `queue` of requests one turn at a time. Requests of one `lot` share its opening stock and status.
WITH RECURSIVE served AS (
    SELECT DISTINCT lot, 0 AS turn, NULL::VARCHAR AS outcome, NULL::VARCHAR AS met_status,
           opening_stock AS stock_after, opening_status AS status_after
    FROM queue
    UNION ALL
    SELECT lot, next_turn, verdict, status_after, stock_after - if(verdict = 'accepted', quantity, 0),
           if(verdict = 'accepted' AND quantity = stock_after, 'SOLD_OUT', status_after)
    FROM (
        SELECT queue.lot, served.turn + 1 AS next_turn, quantity, stock_after, status_after,
               CASE WHEN bad_quantity THEN 'invalid_quantity'
                    WHEN NOT is_listed THEN 'item_not_found'
                    WHEN status_after <> 'ACTIVE' THEN 'item_not_active'
                    WHEN buyer_id = seller_id THEN 'self_purchase'
                    WHEN quantity > stock_after THEN 'insufficient_stock'
                    WHEN bad_order THEN 'invalid_order'
                    ELSE 'accepted' END AS verdict
        FROM served JOIN queue ON queue.lot = served.lot AND queue.turn = served.turn + 1
    )
)
SELECT * FROM queue JOIN served USING (lot, turn)
