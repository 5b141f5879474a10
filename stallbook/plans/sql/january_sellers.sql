-- Live users with their number of completed sales in January 2020, if any.
SELECT customer_account.*, ventas_enero_2020
FROM customer_account
JOIN (
    SELECT seller_id AS customer_id, count(*) AS ventas_enero_2020
    FROM order_table
    WHERE status = 'COMPLETED' AND date_trunc('month', created_at) = DATE '2020-01-01'
    GROUP BY ALL
) USING (customer_id)
WHERE deleted_at IS NULL
