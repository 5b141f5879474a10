-- The categories that a root reaches, with what they inherit on the way down.
WITH RECURSIVE tree AS (
    SELECT category_id, [category_id] AS chain, name AS path, is_active IS FALSE AS is_hidden
    FROM category
    WHERE parent_id IS NULL
    UNION ALL
    SELECT child.category_id, [child.category_id] || chain, tree.path || ' > ' || name, is_hidden OR is_active IS FALSE
    FROM category AS child JOIN tree ON child.parent_id = tree.category_id
)
SELECT * FROM tree
