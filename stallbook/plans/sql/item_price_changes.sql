SELECT today.item_id, today.snapshot_date, today.price, today.currency, earlier.snapshot_date AS previous_date,
       earlier.price AS previous_price, earlier.currency AS previous_currency,
       CASE WHEN today.currency = earlier.currency AND earlier.price > 0
            THEN today.price::DOUBLE / earlier.price::DOUBLE END AS price_ratio
FROM item_daily_snapshot AS today
ASOF JOIN item_daily_snapshot AS earlier
    ON earlier.item_id = today.item_id AND earlier.snapshot_date < today.snapshot_date
WHERE today.price <> earlier.price OR today.currency <> earlier.currency
