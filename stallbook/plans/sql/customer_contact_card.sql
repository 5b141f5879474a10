WITH addresses AS (FROM address WHERE deleted_at IS NULL), phones AS (FROM phone WHERE deleted_at IS NULL)
SELECT customer_id, email, address_id, street, number, city, zip_code, phone_id, country_code, area_code, phone_number,
       (SELECT count(*) FROM addresses WHERE addresses.customer_id = person.customer_id) AS live_addresses,
       (SELECT count(*) FROM phones WHERE phones.customer_id = person.customer_id) AS live_phones
FROM customer_account AS person
LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM addresses WHERE is_primary ORDER BY address_id DESC)
    USING (customer_id)
LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM phones WHERE is_primary ORDER BY phone_id DESC) USING (customer_id)
WHERE person.deleted_at IS NULL
