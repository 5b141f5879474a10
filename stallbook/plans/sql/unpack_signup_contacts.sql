WITH forms AS (FROM (${signup_forms}) WHERE form IS NOT NULL), entries AS (
    SELECT signup_id, 'address' AS kind, generate_subscripts(addresses, 1) AS place, unnest(addresses) AS entry FROM forms
    UNION ALL
    SELECT signup_id, 'phone', generate_subscripts(phones, 1), unnest(phones) FROM forms
)
SELECT signup_id, kind, (place - 1)::INT AS list_index,
       entry ->> if(kind = 'address', 'street', 'phone_number') AS contact,
       entry ->> if(kind = 'address', 'zip_code', 'type') AS detail,
       if(json_exists(entry, 'is_primary'), (entry ->> 'is_primary') = 'true', false) AS is_primary,
       NOT json_exists(entry, 'is_primary') AS defaulted
FROM entries
