WITH sellers AS (
    SELECT seller_id, count(*) AS orders,
           count(*) FILTER (status = 'CANCELLED') AS cancelled,
           count(*) FILTER (status = 'RETURNED') AS returned,
           count(*) FILTER (delivered_at >= created_at) AS deliveries,
           list_sort(list((epoch_us(delivered_at) - epoch_us(created_at)) / 3.6e9) FILTER (delivered_at >= created_at))
               AS durations,
           count(*) FILTER (delivered_at < created_at) AS delivered_before_created
    FROM order_table
    GROUP BY seller_id
)
SELECT seller_id, orders, cancelled, returned, deliveries, durations[(deliveries + 1) // 2] AS median_hours,
       durations[(9 * deliveries + 9) // 10] AS p90_hours, delivered_before_created
FROM sellers
