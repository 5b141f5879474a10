WITH valid AS (
    SELECT 'address' AS table_name, address_id AS row_id, field_update.*,
           CASE column_name WHEN 'street' THEN street WHEN 'apartment' THEN apartment ELSE zip_code END AS old_value
    FROM field_update JOIN address USING (address_id)
    WHERE CASE column_name
        WHEN 'street' THEN length(new_value) <= 30
        WHEN 'apartment' THEN new_value IS NULL OR length(new_value) <= 20
        WHEN 'zip_code' THEN new_value IS NULL OR new_value SIMILAR TO '[0-9]{4,10}'
    END
    UNION ALL
    SELECT 'phone', phone_id, field_update.*, if(column_name = 'type', type, area_code)
    FROM field_update JOIN phone USING (phone_id)
    WHERE CASE column_name
        WHEN 'type' THEN new_value IS NULL OR new_value IN ('MOBILE', 'HOME', 'WORK')
        WHEN 'area_code' THEN new_value IS NULL OR length(new_value) <= 5
    END
    UNION ALL
    SELECT 'category', category_id, field_update.*, if(column_name = 'is_active', is_active::VARCHAR, description)
    FROM field_update JOIN category USING (category_id)
    WHERE CASE column_name
        WHEN 'is_active' THEN new_value IS NULL OR new_value IN ('true', 'false')
        WHEN 'description' THEN length(new_value) <= 255
    END
)
SELECT DISTINCT ON (table_name, row_id, column_name)
    table_name, row_id, column_name, old_value, new_value, old_value IS DISTINCT FROM new_value AS changed,
    updated_by, TIMESTAMP '2025-09-22' AS updated_at
FROM valid
ORDER BY changed_at DESC, update_id DESC
