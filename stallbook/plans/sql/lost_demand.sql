SELECT item_id, sum(if(outcome = 'accepted', quantity, 0))::BIGINT AS units_sold,
       count(*) FILTER (is_lost) AS lost_requests, coalesce(sum(quantity) FILTER (is_lost), 0)::BIGINT AS lost_units,
       count(DISTINCT buyer_id) FILTER (is_lost) AS lost_buyers, min(requested_at) FILTER (is_lost) AS first_lost_at,
       min(requested_at) FILTER (outcome = 'accepted' AND stock_after = 0) AS sold_out_at
FROM (
    SELECT *, outcome = 'insufficient_stock' OR (outcome = 'item_not_active' AND met_status = 'SOLD_OUT') AS is_lost
    FROM (${purchase_decisions})
)
GROUP BY item_id
HAVING lost_requests > 0
