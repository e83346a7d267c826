-- The least-squares line through daily revenue, 30 days ahead.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), days AS (
    SELECT order_date, sum(amount) AS earned
    FROM sold WHERE order_date IS NOT NULL GROUP BY ALL HAVING earned IS NOT NULL
), line AS (
    SELECT regr_slope(earned, order_date - DATE '2020-01-01') AS slope,
           regr_intercept(earned, order_date - DATE '2020-01-01') AS intercept, max(order_date) AS last_day
    FROM days HAVING count(*) > 1
), ahead AS (
    SELECT *, unnest(generate_series(1, 30))::INT AS days_ahead FROM line
)
SELECT last_day + days_ahead AS forecast_date, days_ahead,
       intercept + slope * (last_day + days_ahead - DATE '2020-01-01') AS forecast_revenue,
       slope AS slope_per_day
FROM ahead
