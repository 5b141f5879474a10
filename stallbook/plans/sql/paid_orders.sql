-- Completed and paid orders with their values.
SELECT * FROM (${valued_orders}) WHERE status = 'COMPLETED' AND payment_status = 'PAID'
