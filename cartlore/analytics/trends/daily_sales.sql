-- Orders, customers, revenue and mean line revenue of each day with a sale.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
)
SELECT order_date, count(DISTINCT order_id) AS orders_count, count(DISTINCT customer_id) AS unique_customers,
       round(sum(amount), 2) AS daily_revenue,
       round((sum(amount) * 1000000)::HUGEINT // nullif(count(amount) * 1000, 0) * 0.001, 2) AS avg_order_value
FROM sold GROUP BY order_date
