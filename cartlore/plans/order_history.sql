-- Every version of every order that differs from the one before it, with the period in which it held.
WITH counted AS (
    SELECT * EXCLUDE (message_id) FROM order_feed
    WHERE order_id IS NOT NULL AND coalesce(length(order_status), 0) <= 20
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
    QUALIFY row_number() OVER (PARTITION BY order_id, sent_at ORDER BY message_id DESC) = 1
), changes AS (
    SELECT * FROM (SELECT * FROM shop_orders UNION ALL BY NAME SELECT * FROM counted)
    WINDOW in_order AS (PARTITION BY order_id ORDER BY sent_at NULLS FIRST)
    QUALIFY row_number() OVER in_order = 1
         OR customer_id IS DISTINCT FROM lag(customer_id) OVER in_order
         OR order_date IS DISTINCT FROM lag(order_date) OVER in_order
         OR ship_date IS DISTINCT FROM lag(ship_date) OVER in_order
         OR order_status IS DISTINCT FROM lag(order_status) OVER in_order
)
SELECT order_id, row_number() OVER in_order AS version_number, customer_id, order_date, ship_date, order_status,
       sent_at AS valid_from, lead(sent_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY order_id ORDER BY sent_at NULLS FIRST)
