-- Products, orders, units and revenue of every rooted node's whole subtree.
WITH RECURSIVE sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), lineage AS (
    SELECT category_id, category_name, [category_id] AS ids, category_name AS names
    FROM category_hierarchy WHERE parent_category_id IS NULL
    UNION ALL
    SELECT child.category_id, child.category_name, list_append(ids, child.category_id),
           names || ' > ' || child.category_name
    FROM lineage JOIN category_hierarchy child ON child.parent_category_id = lineage.category_id
), rooted AS (
    SELECT product_id, subcategory, min(category_id) AS root_id
    FROM products JOIN lineage ON len(ids) = 1 AND category_name = category
    GROUP BY ALL
), attached AS (
    SELECT product_id, coalesce(min(category_id), root_id) AS category_id
    FROM rooted LEFT JOIN (FROM lineage WHERE len(ids) > 1) ON ids[1] = root_id AND category_name = subcategory
    GROUP BY product_id, root_id
), beneath AS (
    SELECT product_id, unnest(ids) AS category_id FROM attached JOIN lineage USING (category_id)
)
SELECT category_id, len(ids)::INT AS level, count(DISTINCT product_id) AS product_count,
       count(DISTINCT order_id) AS total_orders, coalesce(sum(quantity), 0)::BIGINT AS total_units_sold,
       round(coalesce(sum(amount), 0), 2) AS total_revenue
FROM lineage LEFT JOIN beneath USING (category_id) LEFT JOIN sold USING (product_id)
GROUP BY category_id, ids
