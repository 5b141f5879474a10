WITH formed AS (
    SELECT DISTINCT *
    FROM field_update SEMI JOIN customer_account USING (customer_id)
    WHERE (column_name IN ('first_name', 'last_name') AND length(new_value) <= 50)
        OR (column_name = 'gender' AND new_value IN ('M', 'F', 'OTHER'))
        OR (
            column_name = 'email' AND length(new_value) <= 254
            AND new_value SIMILAR TO '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'
        )
), valid AS (
    SELECT *, (changed_at, update_id) AS turn
    FROM formed AS this
    WHERE column_name <> 'email' OR NOT (
        EXISTS (FROM customer_account WHERE email = this.new_value AND customer_id <> this.customer_id)
        OR EXISTS (
            FROM formed
            WHERE column_name = 'email' AND new_value = this.new_value AND customer_id <> this.customer_id
                AND (changed_at, update_id) < (this.changed_at, this.update_id)
        )
    )
)
SELECT customer_id,
       coalesce(last(new_value ORDER BY turn) FILTER (column_name = 'first_name'), first_name) AS first_name,
       coalesce(last(new_value ORDER BY turn) FILTER (column_name = 'last_name'), last_name) AS last_name,
       coalesce(last(new_value ORDER BY turn) FILTER (column_name = 'gender'), gender) AS gender,
       coalesce(last(new_value ORDER BY turn) FILTER (column_name = 'email'), email) AS email,
       last(valid.updated_by ORDER BY turn) AS updated_by, TIMESTAMP '2025-09-22' AS updated_at
FROM valid JOIN customer_account USING (customer_id)
GROUP BY customer_id, first_name, last_name, gender, email
