-- Each distinct form with its payload as JSON in `form`, which is null unless it has the declared shape.
WITH parsed AS (
    SELECT DISTINCT signup_id, received_at, CASE WHEN json_valid(payload) THEN payload END::JSON AS form FROM signup
), listed AS (
    SELECT *, json_extract(form, '$.addresses[*]') AS addresses, json_extract(form, '$.phones[*]') AS phones FROM parsed
)
SELECT * REPLACE (CASE WHEN
    json_type(form) = 'OBJECT'
    AND list_has_all(
        ['VARCHAR', 'NULL'], json_type(form, ['first_name', 'last_name', 'dni', 'gender', 'email', 'birth_date'])
    )
    AND list_has_all(['ARRAY', 'NULL'], json_type(form, ['addresses', 'phones']))
    AND false NOT IN [
        json_type(entry) = 'OBJECT' AND list_has_all(['BOOLEAN', 'NULL'], json_type(entry, ['is_primary']))
        FOR entry IN addresses || phones
    ]
    AND false NOT IN [
        list_has_all(
            ['VARCHAR', 'NULL'],
            json_type(entry, ['street', 'number', 'apartment', 'city', 'state', 'country', 'zip_code'])
        )
        FOR entry IN addresses
    ]
    AND false NOT IN [
        list_has_all(['VARCHAR', 'NULL'], json_type(entry, ['phone_number', 'country_code', 'area_code', 'type']))
        FOR entry IN phones
    ]
THEN form END AS form)
FROM listed
