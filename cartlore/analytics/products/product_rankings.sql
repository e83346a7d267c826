-- Each sold product's revenue ranks, and the unrounded median revenue of its category.
WITH per_product AS (
    SELECT product_id, category,
           sum(quantity::DECIMAL(19, 0) * i.unit_price * (100 - discount_percent) * 0.01) AS earned
    FROM order_items i JOIN shop_orders USING (order_id) JOIN products USING (product_id)
    WHERE order_status = 'Completed'
    GROUP BY product_id, category
), sorted AS (
    SELECT category AS name, list(earned ORDER BY earned) AS v FROM per_product WHERE earned IS NOT NULL GROUP BY ALL
)
SELECT product_id, category, earned AS total_revenue,
       rank() OVER (PARTITION BY category ORDER BY earned DESC NULLS FIRST) AS category_rank,
       rank() OVER (ORDER BY earned DESC NULLS FIRST) AS revenue_rank,
       (v[(len(v) + 1) // 2] + v[len(v) // 2 + 1]) * 0.5 AS category_median_revenue
FROM per_product LEFT JOIN sorted ON category IS NOT DISTINCT FROM name
