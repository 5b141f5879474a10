WITH members AS (
    SELECT DISTINCT buyer_id, date_trunc('month', created_at) AS basket_month, item_id
    FROM order_table
    WHERE status = 'COMPLETED' AND created_at IS NOT NULL
), pairs AS (
    SELECT one.item_id, other.item_id AS other_item_id, count(*) AS shared_baskets
    FROM members AS one JOIN members AS other USING (buyer_id, basket_month)
    WHERE one.item_id <> other.item_id
    GROUP BY ALL
    HAVING shared_baskets >= 2
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY shared_baskets DESC, other_item_id)::INT AS ranking,
       other_item_id, shared_baskets, shared_baskets / baskets AS confidence
FROM pairs
JOIN (SELECT item_id, count(*) AS baskets FROM members GROUP BY ALL) USING (item_id)
QUALIFY ranking <= 5
