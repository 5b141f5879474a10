-- Every order with its status and payment status after the last valid update of each.
WITH last AS (
    SELECT DISTINCT ON (order_id, column_name) * FROM (${valid_state_updates}) ORDER BY changed_at DESC, update_id DESC
)
SELECT stored.*, if(state.update_id IS NULL, status, state.new_value) AS new_status,
       if(payment.update_id IS NULL, payment_status, payment.new_value) AS new_payment_status
FROM (${valued_orders}) AS stored
LEFT JOIN (FROM last WHERE column_name = 'status') AS state USING (order_id)
LEFT JOIN (FROM last WHERE column_name = 'payment_status') AS payment USING (order_id)
