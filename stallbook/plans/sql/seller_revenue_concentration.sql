WITH sellers AS (
    SELECT currency, seller_id, sum(value) AS revenue FROM (${paid_orders}) GROUP BY ALL HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS ranking, sum(revenue) OVER best_first AS cumulative_revenue,
           sum(revenue) OVER (PARTITION BY currency) AS total
    FROM sellers
    WINDOW best_first AS (PARTITION BY currency ORDER BY revenue DESC, seller_id)
)
SELECT * EXCLUDE (total), cumulative_revenue::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (cumulative_revenue - revenue) * 100 < total * 80 THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS tier
FROM ranked
