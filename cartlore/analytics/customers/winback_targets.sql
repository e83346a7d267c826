-- Customers overdue on 2025-01-01, numbered by value within their country.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), purchases AS (
    SELECT * FROM shop_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), gaps AS (
    SELECT customer_id, order_date,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM purchases
), rhythm AS (
    SELECT customer_id, count(*) AS total_orders,
           floor(avg(gap) + 0.5)::INT AS usual,
           floor(round(stddev_samp(gap), 9) + 0.5)::INT AS spread,
           min(order_date) AS earliest, max(order_date) AS latest,
           (DATE '2025-01-01' - max(order_date))::INT AS silence
    FROM gaps GROUP BY customer_id
), spend AS (
    SELECT customer_id, sum(amount) AS spent FROM sold WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT customer_id, email, country, silence - usual - spread AS days_overdue,
       round(coalesce(spent, 0), 2) AS lifetime_value,
       row_number() OVER (PARTITION BY country ORDER BY coalesce(spent, 0) DESC, customer_id) AS priority
FROM rhythm JOIN customers USING (customer_id) LEFT JOIN spend USING (customer_id)
WHERE silence > usual + spread
