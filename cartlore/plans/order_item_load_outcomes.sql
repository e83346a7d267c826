-- The outcome of inserting each line message, after the orders have been loaded.
WITH valid AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND coalesce(length(order_status), 0) <= 20
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
), known AS (
    SELECT order_id FROM shop_orders UNION SELECT order_id FROM valid
), checked AS (
    SELECT DISTINCT *,
           CASE WHEN order_item_id IS NULL THEN 'null_key'
                WHEN order_id IS NOT NULL AND order_id NOT IN (FROM known) THEN 'unknown_order'
                WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
                THEN 'unknown_product' END AS fault
    FROM order_item_feed
)
SELECT message_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN order_item_id IN (SELECT order_item_id FROM order_items)
              OR message_id > min(message_id) OVER (PARTITION BY order_item_id, fault) THEN 'duplicate_key'
            ELSE 'loaded' END AS outcome,
       order_item_id, order_id, product_id, quantity, unit_price, discount_percent
FROM checked
