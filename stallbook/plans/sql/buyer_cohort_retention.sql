WITH purchases AS (
    SELECT buyer_id, created_at, date_trunc('month', min(created_at) OVER (PARTITION BY buyer_id))::DATE AS cohort_month
    FROM order_table
    WHERE status = 'COMPLETED' AND created_at IS NOT NULL
), activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, created_at)::INT AS months_since,
           count(DISTINCT buyer_id) AS active_buyers
    FROM purchases
    GROUP BY ALL
)
SELECT activity.*, cohort_size, active_buyers / cohort_size AS retention
FROM activity
JOIN (SELECT cohort_month, active_buyers AS cohort_size FROM activity WHERE months_since = 0) USING (cohort_month)
