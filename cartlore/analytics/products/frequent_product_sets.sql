-- Sets of products found in at least 5 baskets and at least one basket in a thousand.
WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE order_status = 'Completed' AND product_id IS NOT NULL
), threshold AS (
    SELECT count(DISTINCT order_id) AS total, greatest(5, count(DISTINCT order_id) / 1000) AS needed
    FROM baskets
), found AS (
    SELECT [product_id] AS ids, list(order_id) AS holders
    FROM baskets GROUP BY product_id HAVING count(*) >= (SELECT needed FROM threshold)
    UNION ALL
    SELECT list_append(ids, product_id), list(order_id)
    FROM (SELECT ids, unnest(holders) AS order_id FROM found) JOIN baskets USING (order_id)
    WHERE product_id > ids[-1]
    GROUP BY ids, product_id HAVING count(*) >= (SELECT needed FROM threshold)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, len(holders) AS order_count,
       len(holders) / (SELECT total FROM threshold) AS support
FROM found WHERE len(ids) > 1
