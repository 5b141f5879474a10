SELECT category_id, chain[-1] AS root_id, (len(chain) - 1)::INT AS level, rooted.path
FROM category
LEFT JOIN (${rooted_categories}) AS rooted USING (category_id)
