WITH RECURSIVE requested AS (
    SELECT category_id, category_id IN (SELECT category_id FROM item) AS has_items,
           ARRAY(
               SELECT child.category_id FROM category AS child
               WHERE child.parent_id = category.category_id AND child.category_id <> child.parent_id
           ) AS children
    FROM category
    WHERE category_id IN (SELECT category_id FROM delete_request WHERE operation = 'HARD_DELETE')
), progress AS (
    SELECT 0 AS turn, []::BIGINT[] AS gone
    UNION ALL
    SELECT turn + 1, list(category_id)
    FROM progress JOIN requested ON NOT has_items AND list_has_all(gone, children)
    GROUP BY turn, gone
    HAVING count(*) > len(gone)
)
SELECT category_id,
       CASE WHEN min(turn) IS NOT NULL THEN 'deleted' WHEN has_items THEN 'has_items' ELSE 'has_children' END AS outcome,
       min(turn) AS deleted_in_round
FROM requested
LEFT JOIN (SELECT turn, unnest(gone) AS category_id FROM progress) USING (category_id)
GROUP BY category_id, has_items
