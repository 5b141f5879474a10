-- The state of each listing that a snapshot can hold.
SELECT item_id, price, status, currency
FROM item
WHERE price >= 0 AND length(rtrim(currency, ' ')) <= 3
    AND status IN ('DRAFT', 'ACTIVE', 'INACTIVE', 'SOLD', 'SOLD_OUT', 'DELETED')
