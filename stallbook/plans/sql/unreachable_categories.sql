WITH RECURSIVE above AS (
    SELECT category_id, parent_id AS ancestor_id FROM category ANTI JOIN (${rooted_categories}) USING (category_id)
    UNION
    SELECT above.category_id, parent_id FROM above JOIN category ON category.category_id = ancestor_id
), causes AS (
    SELECT category_id, bool_or(ancestor_id = category_id) AS on_cycle,
           min(ancestor_id) FILTER (ancestor_id IN (SELECT category_id FROM above WHERE ancestor_id = category_id))
               AS cycle_id,
           min(ancestor_id) FILTER (ancestor_id NOT IN (SELECT category_id FROM category)) AS missing_id
    FROM above
    GROUP BY category_id
)
SELECT category_id,
       CASE WHEN on_cycle THEN 'on_cycle'
            WHEN cycle_id IS NOT NULL THEN 'below_cycle'
            WHEN missing_id = parent_id THEN 'missing_parent'
            ELSE 'below_missing_parent' END AS problem,
       coalesce(cycle_id, missing_id) AS cause_id,
       (SELECT count(*) FROM item WHERE item.category_id = causes.category_id AND deleted_at IS NULL) AS live_items
FROM causes JOIN category USING (category_id)
