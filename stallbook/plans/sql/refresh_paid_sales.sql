WITH compared AS (
    SELECT *, (status = 'COMPLETED' AND payment_status = 'PAID') IS TRUE AS was_sale,
           (new_status = 'COMPLETED' AND new_payment_status = 'PAID') IS TRUE AS is_sale
    FROM (${updated_order_states})
)
SELECT order_id, if(is_sale, 'added', 'removed') AS change_type, year(created_at)::INT AS anio,
       month(created_at)::INT AS mes, seller_id, quantity, final_price
FROM compared
WHERE was_sale <> is_sale
