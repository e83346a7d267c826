-- Gapless rank of each category's products by units sold.
SELECT product_id, category, sum(quantity)::BIGINT AS total_units_sold,
       dense_rank() OVER (PARTITION BY category ORDER BY sum(quantity) DESC NULLS FIRST) AS units_rank
FROM order_items JOIN shop_orders USING (order_id) JOIN products USING (product_id)
WHERE order_status = 'Completed'
GROUP BY product_id, category
