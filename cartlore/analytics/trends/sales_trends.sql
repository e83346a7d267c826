-- Daily sales with moving averages over rows, a month-to-date total and weekly growth.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), days AS (
    SELECT order_date, count(DISTINCT order_id) AS placed, count(DISTINCT customer_id) AS buyers,
           sum(amount) AS earned
    FROM sold GROUP BY ALL
), framed AS (
    SELECT *, sum(earned) OVER short AS sum_7, count(earned) OVER short AS days_7,
           sum(earned) OVER long AS sum_30, count(earned) OVER long AS days_30,
           sum(earned) OVER (PARTITION BY year(order_date), month(order_date) ORDER BY order_date) AS month_sum,
           lag(earned, 7) OVER (ORDER BY order_date NULLS LAST) AS earlier
    FROM days
    WINDOW short AS (ORDER BY order_date NULLS LAST ROWS 6 PRECEDING),
           long AS (ORDER BY order_date NULLS LAST ROWS 29 PRECEDING)
)
SELECT order_date, rpad(dayname(order_date), 9, ' ') AS day_of_week,
       placed AS orders_count, buyers AS unique_customers, round(earned, 2) AS daily_revenue,
       round((sum_7 * 1000000)::HUGEINT // nullif(days_7 * 1000, 0) * 0.001, 2) AS moving_avg_7day,
       round((sum_30 * 1000000)::HUGEINT // nullif(days_30 * 1000, 0) * 0.001, 2) AS moving_avg_30day,
       round(month_sum, 2) AS month_running_total,
       round(((round(earned, 2) - earlier) * 1000000)::HUGEINT * 100000
             // nullif((earlier * 1000000)::HUGEINT, 0) * 0.001, 2) AS week_over_week_growth_pct
FROM framed
ORDER BY order_date DESC NULLS FIRST
