WITH activity AS (
    SELECT customer_id, deleted_at IS NULL AS is_live,
           (SELECT count(*) FROM order_table WHERE buyer_id = customer_id) AS orders_bought,
           (SELECT count(*) FROM order_table WHERE seller_id = customer_id) AS orders_sold,
           (SELECT count(*) FROM item WHERE seller_id = customer_id) AS listings,
           greatest(
               (SELECT max(created_at) FROM order_table WHERE buyer_id = customer_id),
               (SELECT max(created_at) FROM order_table WHERE seller_id = customer_id)
           ) AS last_order_at
    FROM customer_account
)
SELECT customer_id, is_live,
       CASE WHEN orders_bought > 0 AND orders_sold + listings > 0 THEN 'both'
            WHEN orders_bought > 0 THEN 'buyer'
            WHEN orders_sold + listings > 0 THEN 'seller'
            ELSE 'none' END AS role,
       orders_bought, orders_sold, listings, last_order_at
FROM activity
