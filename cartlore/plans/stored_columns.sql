-- Every column of the five stored tables, with its type and its row and null counts.
WITH described(table_name, column_name, position, data_type, row_count, filled) AS (
    SELECT 'customers', 'customer_id', 1, 'bigint', count(*), count(customer_id) FROM customers UNION ALL
    SELECT 'customers', 'customer_name', 2, 'string', count(*), count(customer_name) FROM customers UNION ALL
    SELECT 'customers', 'email', 3, 'string', count(*), count(email) FROM customers UNION ALL
    SELECT 'customers', 'registration_date', 4, 'date', count(*), count(registration_date) FROM customers UNION ALL
    SELECT 'customers', 'country', 5, 'string', count(*), count(country) FROM customers UNION ALL
    SELECT 'customers', 'customer_segment', 6, 'string', count(*), count(customer_segment) FROM customers UNION ALL
    SELECT 'products', 'product_id', 1, 'bigint', count(*), count(product_id) FROM products UNION ALL
    SELECT 'products', 'product_name', 2, 'string', count(*), count(product_name) FROM products UNION ALL
    SELECT 'products', 'category', 3, 'string', count(*), count(category) FROM products UNION ALL
    SELECT 'products', 'subcategory', 4, 'string', count(*), count(subcategory) FROM products UNION ALL
    SELECT 'products', 'unit_price', 5, 'decimal(10,2)', count(*), count(unit_price) FROM products UNION ALL
    SELECT 'products', 'cost_price', 6, 'decimal(10,2)', count(*), count(cost_price) FROM products UNION ALL
    SELECT 'shop_orders', 'order_id', 1, 'bigint', count(*), count(order_id) FROM shop_orders UNION ALL
    SELECT 'shop_orders', 'customer_id', 2, 'bigint', count(*), count(customer_id) FROM shop_orders UNION ALL
    SELECT 'shop_orders', 'order_date', 3, 'date', count(*), count(order_date) FROM shop_orders UNION ALL
    SELECT 'shop_orders', 'ship_date', 4, 'date', count(*), count(ship_date) FROM shop_orders UNION ALL
    SELECT 'shop_orders', 'order_status', 5, 'string', count(*), count(order_status) FROM shop_orders UNION ALL
    SELECT 'order_items', 'order_item_id', 1, 'bigint', count(*), count(order_item_id) FROM order_items UNION ALL
    SELECT 'order_items', 'order_id', 2, 'bigint', count(*), count(order_id) FROM order_items UNION ALL
    SELECT 'order_items', 'product_id', 3, 'bigint', count(*), count(product_id) FROM order_items UNION ALL
    SELECT 'order_items', 'quantity', 4, 'int', count(*), count(quantity) FROM order_items UNION ALL
    SELECT 'order_items', 'unit_price', 5, 'decimal(10,2)', count(*), count(unit_price) FROM order_items UNION ALL
    SELECT 'order_items', 'discount_percent', 6, 'decimal(5,2)', count(*), count(discount_percent)
    FROM order_items UNION ALL
    SELECT 'category_hierarchy', 'category_id', 1, 'bigint', count(*), count(category_id)
    FROM category_hierarchy UNION ALL
    SELECT 'category_hierarchy', 'category_name', 2, 'string', count(*), count(category_name)
    FROM category_hierarchy UNION ALL
    SELECT 'category_hierarchy', 'parent_category_id', 3, 'bigint', count(*), count(parent_category_id)
    FROM category_hierarchy
)
SELECT table_name, column_name, position, data_type, position = 1 AS is_primary_key,
       row_count, row_count - filled AS null_count
FROM described
