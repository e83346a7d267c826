-- Each order's revenue and the customer's value up to and including it.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), per_order AS (
    SELECT order_id, customer_id, customer_name, customer_segment, order_date, sum(amount) AS order_revenue
    FROM sold JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT *,
       sum(order_revenue) OVER history AS running_total_clv,
       row_number() OVER history AS order_number,
       count(*) OVER (PARTITION BY customer_id) AS total_orders
FROM per_order
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
