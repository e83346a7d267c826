-- Connected groups of products that share at least 3 orders with a lift of at least 5.
WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE order_status = 'Completed' AND product_id IS NOT NULL
), popularity AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS held, count(DISTINCT order_id) OVER () AS total
    FROM baskets
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, a.held AS held_a, b.held AS held_b, a.total,
           count(*) AS shared
    FROM popularity a JOIN popularity b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
), links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM pairs WHERE shared >= 3 AND shared * total >= 5 * held_a * held_b
), reached AS (
    SELECT product_id AS origin, product_id FROM links GROUP BY ALL HAVING product_id < min(partner)
    UNION
    SELECT origin, partner FROM reached JOIN links USING (product_id) WHERE partner > origin
), members AS (
    SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT product_id, count(*) AS link_count, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM members JOIN links USING (product_id)
GROUP BY product_id, group_id
