SELECT unnest(chain) AS ancestor_id, category_id AS descendant_id, (generate_subscripts(chain, 1) - 1)::INT AS distance
FROM (${rooted_categories})
