-- Each customer id's completed orders in sequence, with the neighbouring dates.
SELECT order_id, customer_id, order_date,
       row_number() OVER history AS order_sequence_number,
       lag(order_date) OVER history AS previous_order_date,
       lead(order_date) OVER history AS next_order_date,
       first_value(order_date) OVER history AS first_order_date
FROM shop_orders
WHERE order_status = 'Completed' AND customer_id IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
