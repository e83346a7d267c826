-- Recency, frequency and exact spend of each buying customer, as of 2025-01-01.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), measures AS (
    SELECT customer_id, customer_name, customer_segment, max(order_date) AS last_order_date,
           (DATE '2025-01-01' - max(order_date))::INT AS days_since_last_order,
           count(DISTINCT order_id) AS total_orders, sum(amount) AS spent
    FROM sold JOIN customers USING (customer_id)
    GROUP BY customer_id, customer_name, customer_segment
)
SELECT * EXCLUDE (spent), spent AS total_spent FROM measures
