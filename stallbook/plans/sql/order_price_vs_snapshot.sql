SELECT DISTINCT ON (order_id)
    order_id, sale.item_id, unit_price, snapshot_date, price AS snapshot_price, snapshot.status AS snapshot_status,
    if(sale.currency = snapshot.currency, unit_price - price, NULL) AS price_difference
FROM order_table AS sale
JOIN item_daily_snapshot AS snapshot ON snapshot.item_id = sale.item_id AND snapshot_date < sale.created_at::DATE
ORDER BY snapshot_date DESC
