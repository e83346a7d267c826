-- Each known customer's completed orders in sequence, with neighbouring dates and gaps.
SELECT order_id, customer_id, customer_name, order_date,
       row_number() OVER history AS order_sequence_number,
       lag(order_date) OVER history AS previous_order_date,
       lead(order_date) OVER history AS next_order_date,
       (order_date - lag(order_date) OVER history)::INT AS days_since_last_purchase,
       min(order_date) OVER (PARTITION BY customer_id) AS first_order_date
FROM shop_orders JOIN customers USING (customer_id)
WHERE order_status = 'Completed'
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
