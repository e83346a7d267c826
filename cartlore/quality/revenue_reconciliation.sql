-- Every order line in one of six buckets that explain the reports' different totals.
WITH lines AS (
    SELECT i.order_item_id,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount,
           CASE WHEN o.order_id IS NULL THEN 'no_order'
                WHEN o.order_status IS DISTINCT FROM 'Completed' THEN 'not_completed'
                WHEN c.customer_id IS NULL AND p.product_id IS NULL THEN 'no_customer_no_product'
                WHEN c.customer_id IS NULL THEN 'no_customer'
                WHEN p.product_id IS NULL THEN 'no_product'
                ELSE 'in_all_reports' END AS bucket
    FROM order_items i
    LEFT JOIN shop_orders o ON o.order_id = i.order_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    LEFT JOIN products p ON p.product_id = i.product_id
), buckets(bucket) AS (
    VALUES ('no_order'), ('not_completed'), ('no_customer_no_product'),
           ('no_customer'), ('no_product'), ('in_all_reports')
)
SELECT bucket, count(order_item_id) AS line_count, count(order_item_id) - count(amount) AS unpriced_lines,
       coalesce(sum(amount), 0) AS revenue
FROM buckets LEFT JOIN lines USING (bucket)
GROUP BY bucket
