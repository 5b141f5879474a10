SELECT request_id, outcome, CASE outcome
    WHEN 'invalid_quantity' THEN format('La cantidad debe ser mayor a 0 (cantidad solicitada: {})', quantity)
    WHEN 'item_not_found' THEN format('No existe el item {}', coalesce(item_id::VARCHAR, '<NULL>'))
    WHEN 'item_not_active'
        THEN format('No se puede comprar un item que no está activo {}. Estado actual={}', item_id, met_status)
    WHEN 'self_purchase' THEN format(
        'El usuario no puede comprar su propio item {}. Vendedor={}, comprador={}', item_id, seller_id, buyer_id
    )
    WHEN 'insufficient_stock' THEN format(
        'No hay stock suficiente para el ítem {}. Stock disponible: {}, cantidad solicitada: {}',
        item_id, stock_after, quantity
    )
END AS message
FROM (${purchase_decisions})
WHERE outcome NOT IN ('accepted', 'invalid_order')
