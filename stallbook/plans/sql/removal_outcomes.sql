-- Whether each row whose removal was requested can go, judged on the tables as stored.
SELECT *, CASE WHEN (table_name, row_id) NOT IN (SELECT (table_name, row_id) FROM (${stored_ids})) THEN 'not_found'
               WHEN (table_name, row_id) IN (SELECT (table_name, row_id) FROM (${blocked_deletes})) THEN 'blocked'
               ELSE 'deleted' END AS outcome
FROM (${requested_removals})
