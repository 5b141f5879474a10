-- The distinct reports that give a listing a price and a status that can be stored.
SELECT DISTINCT *
FROM item_report
WHERE item_id IS NOT NULL AND price >= 0 AND status IN ('DRAFT', 'ACTIVE', 'INACTIVE', 'SOLD_OUT', 'DELETED')
