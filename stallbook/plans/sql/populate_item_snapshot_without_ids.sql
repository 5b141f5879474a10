-- New snapshot ids are free to choose, so ids are left out.
SELECT item_id, snapshot_date, coalesce(taken.price, stored.price) AS price,
       coalesce(taken.status, stored.status) AS status, coalesce(taken.currency, stored.currency) AS currency,
       if(snapshot_id IS NULL, TIMESTAMP '2025-09-22', created_at) AS created_at,
       CASE WHEN snapshot_id IS NULL THEN 'inserted' WHEN taken.price IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM item_daily_snapshot AS stored
FULL JOIN (SELECT *, DATE '2025-09-14' AS snapshot_date FROM (${storable_items})) AS taken
    USING (item_id, snapshot_date)
