-- What becomes of each distinct form, with its identifiers and list sizes.
WITH forms AS (
    SELECT *, form ->> 'email' AS email, form ->> 'dni' AS dni, form ->> 'birth_date' AS born FROM (${signup_forms})
), screened AS (
    SELECT *, CASE
        WHEN form IS NULL THEN 'malformed'
        WHEN (
            length(rtrim(form ->> 'first_name', ' ')) <= 50 AND length(rtrim(form ->> 'last_name', ' ')) <= 50
            AND dni SIMILAR TO '[0-9]{7,8}' AND (form ->> 'gender') IN ('M', 'F', 'OTHER')
            AND length(email) <= 254 AND email SIMILAR TO '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'
            AND born SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND TRY_CAST(born AS DATE) >= DATE '0001-01-01'
        ) IS NOT TRUE THEN 'invalid_customer'
        WHEN false IN [
            (
                length(rtrim(entry ->> 'street', ' ')) <= 30 AND length(rtrim(entry ->> 'number', ' ')) <= 20
                AND length(rtrim(entry ->> 'city', ' ')) <= 30 AND length(rtrim(entry ->> 'country', ' ')) <= 30
                AND (length(rtrim(entry ->> 'apartment', ' ')) <= 20) IS NOT FALSE
                AND (length(rtrim(entry ->> 'state', ' ')) <= 50) IS NOT FALSE
                AND ((entry ->> 'zip_code') SIMILAR TO '[0-9]{4,10}') IS NOT FALSE
            ) IS TRUE
            FOR entry IN addresses
        ] OR false IN [
            (
                (entry ->> 'phone_number') SIMILAR TO '[0-9]{8,15}'
                AND length(rtrim(entry ->> 'country_code', ' ')) <= 5
                AND (length(rtrim(entry ->> 'area_code', ' ')) <= 5) IS NOT FALSE
                AND ((entry ->> 'type') IN ('MOBILE', 'HOME', 'WORK')) IS NOT FALSE
            ) IS TRUE
            FOR entry IN phones
        ]
            OR len([1 FOR entry IN addresses IF (entry ->> 'is_primary') = 'true']) > 1
            OR len([1 FOR entry IN phones IF (entry ->> 'is_primary') = 'true']) > 1
            OR list_unique([entry ->> 'phone_number' FOR entry IN phones]) < len(phones) THEN 'invalid_contact'
        WHEN email IN (SELECT email FROM customer_account) OR dni IN (SELECT dni FROM customer_account)
            THEN 'already_registered'
    END AS refusal
    FROM forms
)
SELECT signup_id, email, dni, len(addresses)::INT AS addresses, len(phones)::INT AS phones, CASE
    WHEN refusal IS NOT NULL THEN refusal
    WHEN row_number() OVER (PARTITION BY refusal, email ORDER BY received_at, signup_id) > 1
        OR row_number() OVER (PARTITION BY refusal, dni ORDER BY received_at, signup_id) > 1 THEN 'duplicate_signup'
    ELSE 'accepted'
END AS outcome
FROM screened
