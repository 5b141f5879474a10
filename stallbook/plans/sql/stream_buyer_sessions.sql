WITH marked AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY buyer_id ORDER BY requested_at) + INTERVAL 30 MINUTE
        AS after_pause
    FROM (SELECT DISTINCT * FROM purchase_request WHERE buyer_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY buyer_id ORDER BY requested_at) AS pauses FROM marked
)
SELECT buyer_id, min(requested_at) AS session_start, max(requested_at) AS session_end, count(*) AS requests,
       count(DISTINCT item_id) AS items
FROM numbered
GROUP BY buyer_id, pauses
