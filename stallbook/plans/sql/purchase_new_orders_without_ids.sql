-- New order ids are free to choose, so they are left out.
SELECT request_id, order_number, buyer_id, seller_id, item_id, quantity, unit_price,
       goods::DECIMAL(14, 2) AS total_amount, discount, taxes, shipping_cost, value::DECIMAL(14, 2) AS final_price,
       currency, 'CREATED' AS status, 'PENDING' AS payment_status, 'PENDING' AS shipping_status, payment_method,
       TIMESTAMP '2025-09-22' AS created_at, TIMESTAMP '2025-09-22' AS updated_at
FROM (${purchase_decisions})
WHERE outcome = 'accepted'
