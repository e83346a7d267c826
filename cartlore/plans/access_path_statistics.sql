-- Rows, distinct keys and the commonest key's rows for each of the seven access paths.
WITH paths(table_name, key_columns, sizes) AS (
    SELECT 'shop_orders', 'customer_id', list(n)
    FROM (SELECT count(*) AS n FROM shop_orders GROUP BY customer_id)
    UNION ALL
    SELECT 'shop_orders', 'order_date', list(n)
    FROM (SELECT count(*) AS n FROM shop_orders GROUP BY order_date)
    UNION ALL
    SELECT 'shop_orders', 'customer_id,order_date,order_status', list(n)
    FROM (SELECT count(*) AS n FROM shop_orders GROUP BY customer_id, order_date, order_status)
    UNION ALL
    SELECT 'order_items', 'order_id', list(n)
    FROM (SELECT count(*) AS n FROM order_items GROUP BY order_id)
    UNION ALL
    SELECT 'order_items', 'product_id', list(n)
    FROM (SELECT count(*) AS n FROM order_items GROUP BY product_id)
    UNION ALL
    SELECT 'customers', 'customer_segment', list(n)
    FROM (SELECT count(*) AS n FROM customers GROUP BY customer_segment)
    UNION ALL
    SELECT 'products', 'category', list(n)
    FROM (SELECT count(*) AS n FROM products GROUP BY category)
)
SELECT table_name, key_columns, coalesce(list_sum(sizes), 0)::BIGINT AS row_count,
       coalesce(len(sizes), 0) AS distinct_keys, coalesce(list_max(sizes), 0) AS largest_key_rows
FROM paths
