-- The latest version of every order once all messages have arrived.
SELECT order_id, customer_id, order_date, ship_date, order_status,
       min(sent_at) OVER (PARTITION BY order_id) AS first_sent_at, sent_at AS last_sent_at,
       count(DISTINCT message_id) OVER (PARTITION BY order_id) AS version_count
FROM order_feed
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, message_id DESC) = 1
