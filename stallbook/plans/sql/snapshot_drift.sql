SELECT item_id,
       CASE WHEN snapshot_id IS NULL THEN 'never_snapshotted' WHEN title IS NULL THEN 'unknown_item' ELSE 'changed' END
           AS drift,
       item.price AS item_price, item.status AS item_status, item.currency AS item_currency, snapshot_date,
       newest.price AS snapshot_price, newest.status AS snapshot_status, newest.currency AS snapshot_currency
FROM item
FULL JOIN (SELECT DISTINCT ON (item_id) * FROM item_daily_snapshot ORDER BY snapshot_date DESC) AS newest
    USING (item_id)
WHERE (item.price = newest.price AND item.status = newest.status AND item.currency = newest.currency) IS NOT TRUE
