WITH findings AS (
    SELECT order_id, unnest([
        if(buyer_id = sale.seller_id, 'self_purchase', NULL),
        if(item.item_id IS NULL, 'unknown_item', NULL),
        if(buyer_id = item.seller_id AND buyer_id <> sale.seller_id, 'owner_purchase', NULL),
        if(sale.seller_id <> item.seller_id, 'seller_mismatch', NULL),
        if(sale.currency <> item.currency, 'currency_mismatch', NULL),
        if(sale.created_at::DATE < published_at, 'before_publication', NULL),
        if(sale.created_at::DATE > end_date, 'after_end', NULL),
        if(sale.created_at > deleted_at, 'after_deletion', NULL)
    ]) AS finding, sale.item_id
    FROM order_table AS sale
    LEFT JOIN item ON item.item_id = sale.item_id
)
SELECT * FROM findings WHERE finding IS NOT NULL
