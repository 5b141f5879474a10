-- The true numbers that approx_category_buyers estimates.
SELECT category_id, sales_period, count(*) AS orders, count(DISTINCT buyer_id) AS buyers
FROM (
    SELECT category_id, buyer_id,
           unnest([strftime(sale.created_at, '%Y-%m'), strftime(sale.created_at, '%Y'), 'all']) AS sales_period
    FROM order_table AS sale JOIN item USING (item_id)
    WHERE sale.status = 'COMPLETED' AND sale.created_at IS NOT NULL
)
GROUP BY ALL
