WITH RECURSIVE identifiers AS (
    SELECT customer_id, 'dni ' || dni AS identifier FROM customer_account WHERE dni <> ''
    UNION
    SELECT customer_id, 'email ' || translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM customer_account WHERE email <> ''
    UNION
    SELECT customer_id, 'phone ' || phone_number
    FROM phone SEMI JOIN customer_account USING (customer_id)
    WHERE deleted_at IS NULL AND phone_number SIMILAR TO '[0-9]{8,15}' AND phone_number NOT SIMILAR TO '0+'
), links AS (
    SELECT DISTINCT one.customer_id AS one_id, other.customer_id AS other_id
    FROM identifiers AS one JOIN identifiers AS other USING (identifier)
), reached AS (
    SELECT customer_id, customer_id AS origin FROM customer_account
    UNION
    SELECT other_id, origin FROM reached JOIN links ON one_id = customer_id WHERE origin < other_id
), members AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (
           SELECT count(*) FROM order_table JOIN members AS seller ON seller.customer_id = seller_id
           WHERE buyer_id = buyer.customer_id AND buyer_id <> seller_id AND seller.group_id = buyer.group_id
       ) AS linked_purchases
FROM members AS buyer
