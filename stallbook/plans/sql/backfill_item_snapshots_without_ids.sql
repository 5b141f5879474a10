-- New snapshot ids are free to choose, so ids are left out.
SELECT item_id, snapshot_date, coalesce(taken.price, stored.price) AS price,
       coalesce(taken.status, stored.status) AS status, coalesce(taken.currency, stored.currency) AS currency,
       if(snapshot_id IS NULL, TIMESTAMP '2025-09-22', created_at) AS created_at
FROM (FROM item_daily_snapshot WHERE snapshot_date IN ('2025-09-07', '2025-09-14', '2025-09-15')) AS stored
FULL JOIN (
    SELECT *, unnest(['2025-09-07', '2025-09-14', '2025-09-15'])::DATE AS snapshot_date FROM (${storable_items})
) AS taken USING (item_id, snapshot_date)
