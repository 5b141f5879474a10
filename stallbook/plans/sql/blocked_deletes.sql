SELECT wanted.table_name, wanted.row_id, rule, count(*) AS referencing_rows
FROM (FROM (${requested_removals}) INTERSECT FROM (${stored_ids})) AS wanted
JOIN (${foreign_key_links}) AS link ON parent_table = wanted.table_name AND parent_id = wanted.row_id
WHERE link.table_name NOT IN ('address', 'phone') AND (link.table_name, link.row_id) <> (parent_table, parent_id)
GROUP BY ALL
