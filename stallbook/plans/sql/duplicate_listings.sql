SELECT item_id, seller_id, min(item_id) OVER same AS first_item_id, count(*) OVER same AS group_size,
       (sum(stock_quantity) OVER same)::BIGINT AS group_stock
FROM (SELECT *, trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g'), ' ') AS plain_title FROM item)
WHERE deleted_at IS NULL AND plain_title <> ''
WINDOW same AS (PARTITION BY seller_id, plain_title)
QUALIFY group_size > 1
