-- Every order with its exact value, and that value as it is stored: null if it overflows.
SELECT *, TRY_CAST(goods AS DECIMAL(14, 2)) AS total_amount, TRY_CAST(value AS DECIMAL(14, 2)) AS final_price
FROM (
    SELECT *, quantity * unit_price::DECIMAL(26, 2) AS goods, goods + shipping_cost + taxes - discount AS value
    FROM order_table
)
