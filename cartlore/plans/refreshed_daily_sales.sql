-- Daily sales recomputed in full after both feeds have been applied.
WITH orders_after AS (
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
)
SELECT order_date, count(DISTINCT order_id) AS orders_count, count(DISTINCT customer_id) AS unique_customers,
       round(sum(amount), 2) AS daily_revenue
FROM sold_after GROUP BY order_date
