SELECT row_id AS customer_id, outcome,
       (SELECT count(*) FROM address WHERE address.customer_id = row_id AND outcome = 'deleted') AS addresses_removed,
       (SELECT count(*) FROM phone WHERE phone.customer_id = row_id AND outcome = 'deleted') AS phones_removed
FROM (${removal_outcomes})
WHERE table_name = 'customer_account'
