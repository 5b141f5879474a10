WITH findings AS (
    SELECT item_id, unnest([
        if(deleted_at IS NOT NULL, 'deleted', NULL),
        if(end_date < '2025-09-22', 'expired', NULL),
        if(stock_quantity <= 0, 'no_stock', NULL),
        if(seller_id NOT IN (SELECT customer_id FROM customer_account WHERE deleted_at IS NULL), 'seller_gone', NULL),
        if(is_hidden IS NOT FALSE, 'category_hidden', NULL)
    ]) AS reason, seller_id
    FROM item
    LEFT JOIN (${rooted_categories}) USING (category_id)
    WHERE status = 'ACTIVE'
)
SELECT * FROM findings WHERE reason IS NOT NULL
