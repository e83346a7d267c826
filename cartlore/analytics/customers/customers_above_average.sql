-- Customers who have spent more than the mean buying customer.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), spend AS (
    SELECT customer_id, customer_name, sum(amount) AS spent,
           sum(sum(amount)) OVER () AS total, count(sum(amount)) OVER () AS buyers
    FROM sold JOIN customers USING (customer_id)
    GROUP BY customer_id, customer_name
)
SELECT customer_id, customer_name, round(spent, 2) AS lifetime_value,
       round((total * 1000000)::HUGEINT // nullif(buyers * 1000, 0) * 0.001, 2) AS average_value
FROM spend
WHERE spent * buyers > total
