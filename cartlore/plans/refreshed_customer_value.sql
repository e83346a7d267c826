-- Customer value before both feeds are applied, and recomputed in full afterwards.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), orders_after AS (
    SELECT * FROM (SELECT * FROM shop_orders UNION ALL BY NAME SELECT * FROM order_feed)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
), items_after AS (
    SELECT * FROM (SELECT * FROM order_items UNION ALL BY NAME SELECT * FROM order_item_feed)
    WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
), sold_after AS (
    SELECT order_id, customer_id, order_date,
           quantity::DECIMAL(19, 0) * unit_price * (100 - discount_percent) * 0.01 AS amount
    FROM items_after JOIN orders_after USING (order_id)
    WHERE order_status = 'Completed'
), states AS (
    SELECT order_id, customer_id, amount, false AS is_after FROM sold
    UNION ALL
    SELECT order_id, customer_id, amount, true FROM sold_after
)
SELECT customer_id,
       count(DISTINCT order_id) FILTER (NOT is_after) AS previous_orders,
       round(sum(amount) FILTER (NOT is_after), 2) AS previous_value,
       count(DISTINCT order_id) FILTER (is_after) AS total_orders,
       round(sum(amount) FILTER (is_after), 2) AS lifetime_value
FROM states JOIN customers USING (customer_id)
GROUP BY customer_id
