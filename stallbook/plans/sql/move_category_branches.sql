WITH active AS (SELECT category_id FROM category WHERE is_active IS NOT FALSE), ancestors AS (
    SELECT category_id, unnest(chain[2:]) AS ancestor_id, generate_subscripts(chain[2:], 1) AS distance
    FROM (${rooted_categories})
), moves AS (
    SELECT category_id, arg_min(ancestor_id, distance) FILTER (ancestor_id IN (FROM active)) AS new_parent_id
    FROM ancestors SEMI JOIN active USING (category_id)
    GROUP BY category_id
    HAVING arg_min(ancestor_id, distance) NOT IN (FROM active)
), rehung AS MATERIALIZED (
    SELECT category.category_id, moves.category_id IS NOT NULL AS moved,
           if(moved, new_parent_id, category.parent_id) AS parent_id, name, is_active, updated_at
    FROM category LEFT JOIN moves ON moves.category_id = category.category_id
), new_tree AS (
    WITH category AS (FROM rehung) SELECT * FROM (${rooted_categories})
)
SELECT category_id, parent_id, moved, (len(chain) - 1)::INT AS level, path,
       if(list_has_any(chain, (SELECT list(category_id) FROM moves)), TIMESTAMP '2025-09-22', updated_at) AS updated_at
FROM rehung LEFT JOIN new_tree USING (category_id)
