-- All the values from which approx_order_value_quantiles picks, in ascending order.
SELECT date_trunc('month', created_at)::DATE AS sales_month, currency, list(value ORDER BY value) AS order_values
FROM (${paid_orders})
WHERE created_at IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
