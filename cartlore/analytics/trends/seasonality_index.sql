-- Mean daily revenue per weekday and month, relative to that of all days.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), days AS (
    SELECT order_date, sum(amount) AS earned
    FROM sold WHERE order_date IS NOT NULL GROUP BY ALL HAVING earned IS NOT NULL
), seasons AS (
    SELECT 'weekday' AS season_type, isodow(order_date)::INT AS period, earned FROM days
    UNION ALL
    SELECT 'month', month(order_date)::INT, earned FROM days
)
SELECT season_type, period, count(*) AS day_count,
       round((sum(earned) * 1000000)::HUGEINT // nullif(count(*) * 1000, 0) * 0.001, 2) AS mean_daily_revenue,
       avg(earned)::DOUBLE / nullif((SELECT avg(earned) FROM days), 0) AS seasonal_index
FROM seasons GROUP BY season_type, period
