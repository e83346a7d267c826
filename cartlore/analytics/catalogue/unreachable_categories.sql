-- Nodes that reach no root, with the cycle or missing parent behind each.
WITH RECURSIVE climbs AS (
    SELECT category_id AS origin, parent_category_id AS parent, parent_category_id AS reached
    FROM category_hierarchy
    UNION
    SELECT origin, parent, parent_category_id FROM climbs JOIN category_hierarchy ON category_id = reached
), verdicts AS (
    SELECT origin, parent, bool_or(reached = origin) AS comes_back,
           min(reached) FILTER (reached NOT IN (SELECT category_id FROM category_hierarchy)) AS missing,
           min(reached) FILTER (reached IN (SELECT origin FROM climbs WHERE reached = origin)) AS looping
    FROM climbs GROUP BY origin, parent HAVING NOT bool_or(reached IS NULL)
)
SELECT origin AS category_id, parent AS parent_category_id,
       CASE WHEN missing IS NOT NULL THEN 'missing_parent'
            WHEN comes_back THEN 'in_cycle'
            ELSE 'below_cycle' END AS reason,
       coalesce(missing, looping) AS cause_id
FROM verdicts
