WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY snapshot_date)
              - row_number() OVER (PARTITION BY item_id, price, status, currency ORDER BY snapshot_date) AS run
    FROM item_daily_snapshot
)
SELECT item_id, min(snapshot_date) AS valid_from,
       lead(min(snapshot_date)) OVER (PARTITION BY item_id ORDER BY min(snapshot_date)) AS valid_to,
       max(snapshot_date) AS last_seen, price, status, currency, count(*) AS snapshots
FROM runs
GROUP BY item_id, price, status, currency, run
