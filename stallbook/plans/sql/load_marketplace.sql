WITH RECURSIVE faulty AS (
    SELECT table_name, row_id FROM (${check_patterns})
    UNION SELECT table_name, row_id FROM (${check_allowed_values})
    UNION SELECT table_name, row_id FROM (${check_ranges_and_dates})
    UNION SELECT table_name, row_id FROM (${check_text_lengths})
), sharing AS (
    SELECT table_name, row_id, rule, first_row_id AS shared_key FROM (${check_unique_keys})
    UNION ALL SELECT 'address', address_id, 'primary', customer_id FROM address WHERE is_primary AND deleted_at IS NULL
    UNION ALL SELECT 'phone', phone_id, 'primary', customer_id FROM phone WHERE is_primary AND deleted_at IS NULL
), repeated AS (
    SELECT DISTINCT table_name, row_id
    FROM sharing ANTI JOIN faulty USING (table_name, row_id)
    QUALIFY row_id > min(row_id) OVER (PARTITION BY table_name, rule, shared_key)
), links AS (
    FROM (${foreign_key_links}) ANTI JOIN (FROM faulty UNION FROM repeated) USING (table_name, row_id)
), tree AS (
    SELECT table_name, row_id FROM links WHERE table_name = 'category' AND parent_id IS NULL
    UNION ALL
    SELECT table_name, links.row_id FROM links JOIN tree USING (table_name) WHERE parent_id = tree.row_id
), parents AS (
    (FROM (${stored_ids}) WHERE table_name = 'customer_account' EXCEPT FROM faulty EXCEPT FROM repeated)
    UNION FROM tree
), children AS (
    FROM parents
    UNION
    SELECT table_name, row_id FROM links GROUP BY ALL
    HAVING bool_and((parent_table, parent_id) IN (SELECT (table_name, row_id) FROM parents))
), loaded AS (
    FROM children
    UNION
    SELECT table_name, row_id FROM links GROUP BY ALL
    HAVING bool_and((parent_table, parent_id) IN (SELECT (table_name, row_id) FROM children))
), counts AS (
    SELECT name AS table_name, (SELECT count(*) FROM (${stored_ids}) AS ids WHERE ids.table_name = name) AS rows_read,
           (SELECT count(*) FROM loaded WHERE loaded.table_name = name) AS rows_loaded,
           (SELECT count(*) FROM faulty WHERE faulty.table_name = name) AS failed_check,
           (SELECT count(*) FROM repeated WHERE repeated.table_name = name) AS failed_unique
    FROM unnest(['customer_account', 'address', 'phone', 'category', 'item', 'order_table', 'item_daily_snapshot'])
        AS names(name)
)
SELECT *, rows_read - rows_loaded - failed_check - failed_unique AS failed_reference FROM counts
