-- The outcome of inserting each order message.
WITH checked AS (
    SELECT DISTINCT *,
           CASE WHEN order_id IS NULL THEN 'null_key'
                WHEN length(order_status) > 20 THEN 'too_long'
                WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
                THEN 'unknown_customer' END AS fault
    FROM order_feed
)
SELECT message_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN order_id IN (SELECT order_id FROM shop_orders)
              OR message_id > min(message_id) OVER (PARTITION BY order_id, fault) THEN 'duplicate_key'
            ELSE 'loaded' END AS outcome,
       order_id, customer_id, order_date, ship_date, order_status
FROM checked
