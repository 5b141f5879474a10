SELECT date_trunc('hour', requested_at) AS window_start, category_id, count(*) AS requests,
       sum(quantity)::BIGINT AS units, count(*) FILTER (received_at > requested_at + INTERVAL 1 HOUR) AS late_requests
FROM (SELECT DISTINCT * FROM purchase_request WHERE quantity > 0)
JOIN item USING (item_id)
GROUP BY ALL
