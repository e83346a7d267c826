-- Orders larger than their own customer's mean order.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), per_order AS (
    SELECT order_id, customer_id, order_date, sum(amount) AS spent,
           sum(sum(amount)) OVER own AS total, count(sum(amount)) OVER own AS priced
    FROM sold JOIN customers USING (customer_id)
    GROUP BY order_id, customer_id, order_date
    WINDOW own AS (PARTITION BY customer_id)
)
SELECT order_id, customer_id, order_date, round(spent, 2) AS order_revenue,
       round((total * 1000000)::HUGEINT // nullif(priced * 1000, 0) * 0.001, 2) AS customer_average
FROM per_order
WHERE spent * priced > total
