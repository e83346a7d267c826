-- Support, confidence and lift of every pair of products that share an order.
WITH baskets AS (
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
)
SELECT product_a, product_b, shared AS shared_orders, shared / total AS support,
       shared / held_a AS confidence_a_to_b, shared / held_b AS confidence_b_to_a,
       shared * total / (held_a * held_b) AS lift
FROM pairs
