-- The exact revenue of each completed order of a known customer.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
)
SELECT order_id, customer_id, customer_name, customer_segment, order_date, sum(amount) AS order_revenue
FROM sold JOIN customers USING (customer_id)
GROUP BY ALL
