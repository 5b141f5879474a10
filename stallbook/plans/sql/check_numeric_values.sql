WITH numbers AS (
    SELECT DISTINCT update_id, column_name, new_value,
           new_value SIMILAR TO if(column_name = 'quantity', '-?[0-9]+', '-?[0-9]+(\.[0-9]+)?') AS is_number,
           if(column_name = 'quantity', TRY_CAST(new_value AS INT), TRY_CAST(new_value AS DECIMAL(20, 2))) AS number
    FROM field_update
    WHERE column_name IN ('quantity', 'discount', 'taxes', 'shipping_cost')
)
SELECT update_id, column_name, new_value,
       CASE WHEN new_value IS NULL THEN 'missing'
            WHEN NOT is_number THEN 'not_a_number'
            WHEN abs(number) < 10000000000 THEN 'ok'
            ELSE 'overflow' END AS verdict,
       if(verdict = 'ok', number, NULL)::DECIMAL(12, 2) AS parsed_value
FROM numbers
