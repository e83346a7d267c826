-- Sales trends over calendar days, where a day without sales counts as zero.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS sales_date FROM sold
), days AS (
    SELECT sales_date, count(DISTINCT order_id) AS orders_count, coalesce(sum(amount), 0) AS earned
    FROM calendar LEFT JOIN sold ON order_date = sales_date GROUP BY ALL
), framed AS (
    SELECT *, sum(earned) OVER short AS sum_7, count(earned) OVER short AS days_7,
           sum(earned) OVER long AS sum_30, count(earned) OVER long AS days_30,
           sum(earned) OVER (PARTITION BY year(sales_date), month(sales_date) ORDER BY sales_date) AS month_sum,
           lag(earned, 7) OVER (ORDER BY sales_date NULLS LAST) AS earlier
    FROM days
    WINDOW short AS (ORDER BY sales_date NULLS LAST ROWS 6 PRECEDING),
           long AS (ORDER BY sales_date NULLS LAST ROWS 29 PRECEDING)
)
SELECT sales_date, orders_count, round(earned, 2) AS daily_revenue,
       round((sum_7 * 1000000)::HUGEINT // nullif(days_7 * 1000, 0) * 0.001, 2) AS moving_avg_7day,
       round((sum_30 * 1000000)::HUGEINT // nullif(days_30 * 1000, 0) * 0.001, 2) AS moving_avg_30day,
       round(month_sum, 2) AS month_running_total,
       round(((earned - earlier) * 1000000)::HUGEINT * 100000
             // nullif((earlier * 1000000)::HUGEINT, 0) * 0.001, 2) AS week_over_week_growth_pct
FROM framed
