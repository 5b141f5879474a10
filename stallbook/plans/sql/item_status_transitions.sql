SELECT today.snapshot_date, eve.status AS from_status, today.status AS to_status, count(*) AS items,
       count(*) / sum(count(*)) OVER (PARTITION BY today.snapshot_date, eve.status) AS share
FROM item_daily_snapshot AS today
JOIN item_daily_snapshot AS eve ON eve.item_id = today.item_id AND eve.snapshot_date + 1 = today.snapshot_date
GROUP BY today.snapshot_date, eve.status, today.status
