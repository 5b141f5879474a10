-- The distinct listing reports that break no rule of the item table.
SELECT DISTINCT *
FROM item_report
WHERE item_id IS NOT NULL AND price >= 0 AND coalesce(stock_quantity, 0) >= 0
    AND length(rtrim(title, ' ')) <= 255 AND length(rtrim(currency, ' ')) <= 3
    AND (status IS NULL OR status IN ('DRAFT', 'ACTIVE', 'INACTIVE', 'SOLD_OUT', 'DELETED'))
    AND seller_id IN (SELECT customer_id FROM customer_account)
    AND category_id IN (SELECT category_id FROM category)
