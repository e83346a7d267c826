-- Each node that a root reaches, with its path of names and its level.
WITH RECURSIVE lineage AS (
    SELECT category_id, category_name, [category_id] AS ids, category_name AS names
    FROM category_hierarchy WHERE parent_category_id IS NULL
    UNION ALL
    SELECT child.category_id, child.category_name, list_append(ids, child.category_id),
           names || ' > ' || child.category_name
    FROM lineage JOIN category_hierarchy child ON child.parent_category_id = lineage.category_id
)
SELECT node.*, names AS full_path, len(ids)::INT AS level
FROM category_hierarchy node JOIN lineage USING (category_id)
