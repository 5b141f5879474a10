SELECT item_id, DATE '2025-09-15' AS snapshot_date, price, status, currency,
       CASE WHEN status IS NULL THEN 'NOT_NULL_STATUS'
            WHEN status NOT IN ('DRAFT', 'ACTIVE', 'INACTIVE', 'SOLD', 'SOLD_OUT', 'DELETED') THEN 'CK_SNAPSHOT_STATUS'
            WHEN price < 0 THEN 'CK_SNAPSHOT_PRICE'
            WHEN length(rtrim(currency, ' ')) > 3 THEN 'LENGTH_CURRENCY' END AS broken_rule
FROM item
