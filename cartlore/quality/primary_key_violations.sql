-- Keys that are null or repeated in stored and incoming rows together.
WITH keys(table_name, key_value, message_id) AS (
    SELECT 'shop_orders', order_id, NULL::BIGINT FROM shop_orders
    UNION ALL SELECT 'shop_orders', order_id, message_id FROM order_feed
    UNION ALL SELECT 'order_items', order_item_id, NULL FROM order_items
    UNION ALL SELECT 'order_items', order_item_id, message_id FROM order_item_feed
    UNION ALL SELECT 'category_hierarchy', category_id, NULL FROM category_hierarchy
    UNION ALL SELECT 'category_hierarchy', category_id, message_id FROM new_categories
)
SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'duplicate_key') AS violation,
       count(*) FILTER (message_id IS NULL) AS stored_rows, count(DISTINCT message_id) AS incoming_rows
FROM keys
GROUP BY table_name, key_value
HAVING key_value IS NULL OR stored_rows + incoming_rows > 1
