-- The order table after each order's latest valid version has been merged in.
WITH valid AS (
    SELECT * FROM order_feed
    WHERE order_id IS NOT NULL AND coalesce(length(order_status), 0) <= 20
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
), merged AS (
    SELECT order_id, customer_id, order_date, ship_date, order_status
    FROM (SELECT * FROM shop_orders UNION ALL BY NAME SELECT * FROM valid)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
)
SELECT m.*,
       CASE WHEN s.order_id IS NULL THEN 'inserted'
            WHEN m.customer_id IS DISTINCT FROM s.customer_id OR m.order_date IS DISTINCT FROM s.order_date
              OR m.ship_date IS DISTINCT FROM s.ship_date OR m.order_status IS DISTINCT FROM s.order_status
            THEN 'updated'
            ELSE 'unchanged' END AS action
FROM merged m LEFT JOIN shop_orders s ON s.order_id = m.order_id
