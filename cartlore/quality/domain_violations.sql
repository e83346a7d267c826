-- Values that break a declared length, range or value list, per table, column and rule.
WITH tallies(table_name, column_name, rule, checked_values, violations) AS (
    SELECT 'customers', 'customer_name', 'too_long', count(customer_name),
           count(*) FILTER (length(customer_name) > 100) FROM customers
    UNION ALL
    SELECT 'customers', 'email', 'too_long', count(email),
           count(*) FILTER (length(email) > 100) FROM customers
    UNION ALL
    SELECT 'customers', 'country', 'too_long', count(country),
           count(*) FILTER (length(country) > 50) FROM customers
    UNION ALL
    SELECT 'customers', 'customer_segment', 'too_long', count(customer_segment),
           count(*) FILTER (length(customer_segment) > 20) FROM customers
    UNION ALL
    SELECT 'customers', 'customer_segment', 'not_listed', count(customer_segment),
           count(*) FILTER (customer_segment NOT IN ('Premium', 'Standard', 'Basic')) FROM customers
    UNION ALL
    SELECT 'new_customers', 'customer_name', 'too_long', count(customer_name),
           count(*) FILTER (length(customer_name) > 100) FROM new_customers
    UNION ALL
    SELECT 'new_customers', 'email', 'too_long', count(email),
           count(*) FILTER (length(email) > 100) FROM new_customers
    UNION ALL
    SELECT 'new_customers', 'country', 'too_long', count(country),
           count(*) FILTER (length(country) > 50) FROM new_customers
    UNION ALL
    SELECT 'new_customers', 'customer_segment', 'too_long', count(customer_segment),
           count(*) FILTER (length(customer_segment) > 20) FROM new_customers
    UNION ALL
    SELECT 'new_customers', 'customer_segment', 'not_listed', count(customer_segment),
           count(*) FILTER (customer_segment NOT IN ('Premium', 'Standard', 'Basic')) FROM new_customers
    UNION ALL
    SELECT 'products', 'product_name', 'too_long', count(product_name),
           count(*) FILTER (length(product_name) > 200) FROM products
    UNION ALL
    SELECT 'products', 'category', 'too_long', count(category),
           count(*) FILTER (length(category) > 50) FROM products
    UNION ALL
    SELECT 'products', 'subcategory', 'too_long', count(subcategory),
           count(*) FILTER (length(subcategory) > 50) FROM products
    UNION ALL
    SELECT 'new_products', 'product_name', 'too_long', count(product_name),
           count(*) FILTER (length(product_name) > 200) FROM new_products
    UNION ALL
    SELECT 'new_products', 'category', 'too_long', count(category),
           count(*) FILTER (length(category) > 50) FROM new_products
    UNION ALL
    SELECT 'new_products', 'subcategory', 'too_long', count(subcategory),
           count(*) FILTER (length(subcategory) > 50) FROM new_products
    UNION ALL
    SELECT 'shop_orders', 'order_status', 'too_long', count(order_status),
           count(*) FILTER (length(order_status) > 20) FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'order_status', 'not_listed', count(order_status),
           count(*) FILTER (order_status NOT IN ('Completed', 'Cancelled', 'Returned')) FROM shop_orders
    UNION ALL
    SELECT 'order_feed', 'order_status', 'too_long', count(order_status),
           count(*) FILTER (length(order_status) > 20) FROM order_feed
    UNION ALL
    SELECT 'order_feed', 'order_status', 'not_listed', count(order_status),
           count(*) FILTER (order_status NOT IN ('Completed', 'Cancelled', 'Returned')) FROM order_feed
    UNION ALL
    SELECT 'category_hierarchy', 'category_name', 'too_long', count(category_name),
           count(*) FILTER (length(category_name) > 100) FROM category_hierarchy
    UNION ALL
    SELECT 'new_categories', 'category_name', 'too_long', count(category_name),
           count(*) FILTER (length(category_name) > 100) FROM new_categories
    UNION ALL
    SELECT 'order_items', 'discount_percent', 'out_of_range', count(discount_percent),
           count(*) FILTER (discount_percent < 0 OR discount_percent > 100) FROM order_items
    UNION ALL
    SELECT 'order_item_feed', 'discount_percent', 'out_of_range', count(discount_percent),
           count(*) FILTER (discount_percent < 0 OR discount_percent > 100) FROM order_item_feed
    UNION ALL
    SELECT 'new_products', 'unit_price', 'bad_price', count(unit_price),
           count(*) FILTER (NOT regexp_full_match(unit_price, ' *[+-]?0*[0-9]{1,8}([.][0-9]+)? *')
                            OR regexp_full_match(unit_price, ' *[+-]?0*99999999[.]99[5-9][0-9]* *')) FROM new_products
    UNION ALL
    SELECT 'new_products', 'cost_price', 'bad_price', count(cost_price),
           count(*) FILTER (NOT regexp_full_match(cost_price, ' *[+-]?0*[0-9]{1,8}([.][0-9]+)? *')
                            OR regexp_full_match(cost_price, ' *[+-]?0*99999999[.]99[5-9][0-9]* *')) FROM new_products
)
SELECT * FROM tallies
