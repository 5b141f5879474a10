WITH expected AS (
    SELECT item_id, day::DATE AS snapshot_date
    FROM item
    JOIN generate_series(DATE '2025-09-01', DATE '2025-09-14', INTERVAL 1 DAY) AS days(day)
        ON created_at IS NULL OR day >= created_at::DATE
), missing AS (
    SELECT *, snapshot_date - row_number() OVER (PARTITION BY item_id ORDER BY snapshot_date)::INT AS run
    FROM expected ANTI JOIN item_daily_snapshot USING (item_id, snapshot_date)
)
SELECT item_id, min(snapshot_date) AS gap_start, max(snapshot_date) AS gap_end, count(*)::INT AS missing_days
FROM missing
GROUP BY item_id, run
