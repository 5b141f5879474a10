WITH trades AS (FROM order_table WHERE status = 'COMPLETED' AND created_at IS NOT NULL)
SELECT there.buyer_id AS customer_a, there.seller_id AS customer_b,
       count(DISTINCT there.order_id) AS a_bought, count(DISTINCT back.order_id) AS b_bought,
       min(abs(epoch_us(there.created_at) - epoch_us(back.created_at))) // 1000000 AS closest_seconds
FROM trades AS there
JOIN trades AS back ON back.buyer_id = there.seller_id AND back.seller_id = there.buyer_id
WHERE there.buyer_id < there.seller_id
GROUP BY ALL
