WITH months AS (
    SELECT seller_id, currency, date_trunc('month', created_at)::DATE AS sales_month,
           count(*) AS orders, sum(value) AS revenue
    FROM (${paid_orders})
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, earlier.revenue AS previous_revenue,
       CASE WHEN earlier.revenue > 0 THEN this.revenue::DOUBLE / earlier.revenue::DOUBLE END AS growth_ratio,
       sum(this.revenue) OVER (
           PARTITION BY this.seller_id, this.currency, year(this.sales_month) ORDER BY this.sales_month
       ) AS year_to_date
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.seller_id = this.seller_id AND earlier.currency = this.currency
    AND earlier.sales_month + INTERVAL 1 MONTH = this.sales_month
