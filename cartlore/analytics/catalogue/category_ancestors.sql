-- Every rooted node paired with itself and each node above it.
WITH RECURSIVE lineage AS (
    SELECT category_id, category_name, [category_id] AS ids, category_name AS names
    FROM category_hierarchy WHERE parent_category_id IS NULL
    UNION ALL
    SELECT child.category_id, child.category_name, list_append(ids, child.category_id),
           names || ' > ' || child.category_name
    FROM lineage JOIN category_hierarchy child ON child.parent_category_id = lineage.category_id
)
SELECT unnest(list_reverse(ids)) AS ancestor_id, category_id AS descendant_id,
       unnest(range(len(ids)))::INT AS distance,
       NOT EXISTS (FROM category_hierarchy WHERE parent_category_id = lineage.category_id) AS descendant_is_leaf
FROM lineage
