-- The distinct updates that give a status column of a stored order an allowed value or clear it.
SELECT DISTINCT *
FROM field_update SEMI JOIN order_table USING (order_id)
WHERE CASE column_name
    WHEN 'status' THEN new_value IS NULL OR new_value IN (
        'CREATED', 'PENDING', 'PROCESSING', 'SHIPPED', 'DELIVERED', 'RETURNED', 'CANCELLED', 'COMPLETED'
    )
    WHEN 'payment_status' THEN new_value IS NULL OR new_value IN ('PENDING', 'PROCESSING', 'PAID', 'FAILED', 'REFUNDED')
    WHEN 'shipping_status' THEN new_value IS NULL OR new_value IN (
        'PENDING', 'PREPARING', 'IN_TRANSIT', 'DELIVERED', 'CANCELLED', 'RETURNED'
    )
END
