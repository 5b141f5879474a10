-- Dated, paid orders of live listings, with their month and the listing's category.
SELECT sale.*, year(sale.created_at)::INT AS anio, month(sale.created_at)::INT AS mes, category_id
FROM (${paid_orders}) AS sale
JOIN item USING (item_id)
WHERE item.deleted_at IS NULL AND sale.created_at IS NOT NULL
