SELECT link.table_name, rule, link.row_id, parent_id AS missing_id
FROM (${foreign_key_links}) AS link
ANTI JOIN (${stored_ids}) AS parent ON parent.table_name = parent_table AND parent.row_id = parent_id
WHERE parent_id IS NOT NULL
