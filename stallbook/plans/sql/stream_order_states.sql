WITH states AS (
    SELECT coalesce(COLUMNS('^(new_)?(payment_)?status$'), 'UNKNOWN') AS "\0" FROM (${updated_order_states})
)
SELECT new_status AS status, new_payment_status AS payment_status, count(*) AS orders,
       count(*) FILTER (states.status <> new_status OR states.payment_status <> new_payment_status) AS moved_in
FROM states
GROUP BY new_status, new_payment_status
