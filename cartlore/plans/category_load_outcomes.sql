-- The outcome of inserting each catalogue node of one batch.
WITH RECURSIVE checked AS (
    SELECT DISTINCT *,
           CASE WHEN category_id IS NULL THEN 'null_key'
                WHEN length(category_name) > 100 THEN 'too_long' END AS fault
    FROM new_categories
), keyed AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN category_id IN (SELECT category_id FROM category_hierarchy)
                  OR message_id > min(message_id) OVER (PARTITION BY category_id, fault)
                THEN 'duplicate_key' END AS verdict
    FROM checked
), candidates AS (
    SELECT * FROM keyed WHERE verdict IS NULL
), cut_off AS (
    SELECT category_id FROM candidates
    WHERE parent_category_id NOT IN (
        SELECT category_id FROM category_hierarchy UNION SELECT category_id FROM candidates
    )
    UNION
    SELECT child.category_id FROM candidates child JOIN cut_off ON child.parent_category_id = cut_off.category_id
)
SELECT message_id, coalesce(verdict, if(category_id IN (FROM cut_off), 'unknown_parent', 'loaded')) AS outcome,
       category_id, category_name, parent_category_id
FROM keyed
