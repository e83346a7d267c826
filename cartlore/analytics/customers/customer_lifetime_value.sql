-- Completed orders and revenue per customer, ranked by the unrounded revenue.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
)
SELECT customer_id, customer_name, customer_segment,
       count(DISTINCT order_id) AS total_orders,
       round(sum(amount), 2) AS lifetime_value,
       rank() OVER (ORDER BY sum(amount) DESC NULLS FIRST) AS clv_rank
FROM sold JOIN customers USING (customer_id)
GROUP BY customer_id, customer_name, customer_segment
ORDER BY clv_rank, customer_id
