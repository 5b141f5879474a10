WITH members AS (
    SELECT customer_id,
           first(customer_id) OVER (PARTITION BY dni ORDER BY deleted_at IS NOT NULL, customer_id) AS survivor_id
    FROM customer_account
    WHERE regexp_full_match(dni, '[0-9]{7,8}')
    QUALIFY count(*) OVER (PARTITION BY dni) > 1
), their_addresses AS (FROM address JOIN members USING (customer_id)), their_phones AS (
    SELECT DISTINCT ON (survivor_id, phone_number) *
    FROM phone JOIN members USING (customer_id)
    ORDER BY deleted_at IS NOT NULL, is_primary IS NOT TRUE, customer_id <> survivor_id, phone_id
), survivors AS (SELECT survivor_id AS id, count(*) - 1 AS accounts_removed FROM members GROUP BY survivor_id)
SELECT id AS customer_id, accounts_removed,
       (SELECT count(*) FROM their_addresses WHERE survivor_id = id) AS addresses,
       (SELECT count(*) FROM their_phones WHERE survivor_id = id) AS phones,
       (SELECT count(*) FROM item JOIN members ON seller_id = customer_id WHERE survivor_id = id) AS items,
       (SELECT count(*) FROM order_table JOIN members ON buyer_id = customer_id WHERE survivor_id = id) AS purchases,
       (SELECT count(*) FROM order_table JOIN members ON seller_id = customer_id WHERE survivor_id = id) AS sales,
       (SELECT first(address_id ORDER BY customer_id <> survivor_id, address_id) FROM their_addresses
        WHERE survivor_id = id AND is_primary AND deleted_at IS NULL) AS primary_address_id,
       (SELECT first(phone_id ORDER BY customer_id <> survivor_id, phone_id) FROM their_phones
        WHERE survivor_id = id AND is_primary AND deleted_at IS NULL) AS primary_phone_id
FROM survivors
