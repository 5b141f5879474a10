SELECT item_id, count(*) AS approx_requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM purchase_request
WHERE item_id IS NOT NULL
GROUP BY item_id
QUALIFY approx_requests * 500 >= total_requests
