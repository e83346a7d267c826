-- Revenue, profit and ranks of each sold product against its category's median.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), per_product AS (
    SELECT product_id, product_name, category, subcategory, sum(quantity)::BIGINT AS units,
           sum(amount) AS earned, sum(amount) - sum(quantity::DECIMAL(19, 0) * cost_price) AS profit
    FROM sold JOIN products USING (product_id)
    GROUP BY product_id, product_name, category, subcategory
), sorted AS (
    SELECT category, list(earned ORDER BY earned) AS v FROM per_product WHERE earned IS NOT NULL GROUP BY ALL
), medians AS (
    SELECT category AS name, (v[(len(v) + 1) // 2] + v[len(v) // 2 + 1]) * 0.5 AS middle FROM sorted
)
SELECT product_name, category, subcategory, units AS total_units_sold,
       round(earned, 2) AS total_revenue, round(profit, 2) AS gross_profit,
       round((profit * 1000000)::HUGEINT * 100000
             // nullif((earned * 1000000)::HUGEINT, 0) * 0.001, 2) AS profit_margin_pct,
       rank() OVER (ORDER BY earned DESC NULLS FIRST) AS revenue_rank,
       rank() OVER (PARTITION BY category ORDER BY earned DESC NULLS FIRST) AS category_rank,
       round(middle, 2) AS category_median_revenue,
       if(earned > middle, 'Above Median', 'Below Median') AS performance_vs_category
FROM per_product LEFT JOIN medians ON category IS NOT DISTINCT FROM name
ORDER BY revenue_rank, product_id
