-- The catalogue as an indented outline.
WITH RECURSIVE lineage AS (
    SELECT category_id, category_name, [category_id] AS ids, category_name AS names
    FROM category_hierarchy WHERE parent_category_id IS NULL
    UNION ALL
    SELECT child.category_id, child.category_name, list_append(ids, child.category_id),
           names || ' > ' || child.category_name
    FROM lineage JOIN category_hierarchy child ON child.parent_category_id = lineage.category_id
)
SELECT category_id, repeat(' ', 2 * len(ids) - 2) || category_name AS indented_category_name,
       names AS full_path, len(ids)::INT AS level
FROM lineage
ORDER BY names NULLS LAST, category_id
