-- Days on which a category's revenue lies over three deviations from its previous 30 days.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), kept AS (
    SELECT category, order_date, amount FROM sold JOIN products USING (product_id) WHERE order_date IS NOT NULL
), grid AS (
    SELECT category,
           unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM kept))::DATE
               AS sales_date
    FROM (SELECT DISTINCT category FROM kept)
), days AS (
    SELECT grid.category, sales_date, coalesce(sum(amount), 0) AS earned
    FROM grid LEFT JOIN kept ON kept.category IS NOT DISTINCT FROM grid.category AND order_date = sales_date
    GROUP BY ALL
), compared AS (
    SELECT *, count(*) OVER baseline AS seen, sum(earned) OVER baseline AS total,
           min(earned) OVER baseline < max(earned) OVER baseline AS varies,
           (earned - avg(earned) OVER baseline) / stddev_samp(earned) OVER baseline AS z_score
    FROM days
    WINDOW baseline AS (PARTITION BY category ORDER BY sales_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT category, sales_date, round(earned, 2) AS daily_revenue,
       round((total * 1000000)::HUGEINT // nullif(seen * 1000, 0) * 0.001, 2) AS baseline_mean, z_score
FROM compared
WHERE seen = 30 AND varies AND round(abs(z_score), 12) > 3
