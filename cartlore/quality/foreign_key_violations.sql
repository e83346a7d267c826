-- Ids in stored and incoming rows that point at no parent row.
WITH parents(column_name, missing_value) AS (
    SELECT 'customer_id', customer_id FROM customers
    UNION SELECT 'product_id', product_id FROM products
    UNION SELECT 'order_id', order_id FROM shop_orders
    UNION SELECT 'order_id', order_id FROM order_feed
    UNION SELECT 'parent_category_id', category_id FROM category_hierarchy
    UNION SELECT 'parent_category_id', category_id FROM new_categories
), pointers(table_name, column_name, missing_value, row_id) AS (
    SELECT 'shop_orders', 'customer_id', customer_id, order_id FROM shop_orders
    UNION SELECT 'order_feed', 'customer_id', customer_id, message_id FROM order_feed
    UNION SELECT 'order_items', 'product_id', product_id, order_item_id FROM order_items
    UNION SELECT 'order_item_feed', 'product_id', product_id, message_id FROM order_item_feed
    UNION SELECT 'order_items', 'order_id', order_id, order_item_id FROM order_items
    UNION SELECT 'order_item_feed', 'order_id', order_id, message_id FROM order_item_feed
    UNION SELECT 'category_hierarchy', 'parent_category_id', parent_category_id, category_id FROM category_hierarchy
    UNION SELECT 'new_categories', 'parent_category_id', parent_category_id, message_id FROM new_categories
)
SELECT table_name, column_name, missing_value, count(*) AS row_count
FROM pointers ANTI JOIN parents USING (column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
