-- Each line message with the earliest message of its order within an hour either way.
SELECT line.message_id AS line_message_id, line.order_id, head.message_id AS order_message_id,
       customer_id, order_status,
       quantity::DECIMAL(19, 0) * unit_price * (100 - discount_percent) * 0.01 AS line_revenue
FROM order_item_feed line
LEFT JOIN order_feed head
       ON head.order_id = line.order_id
      AND head.sent_at BETWEEN line.sent_at - INTERVAL 1 HOUR AND line.sent_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY line.message_id ORDER BY head.sent_at, head.message_id) = 1
