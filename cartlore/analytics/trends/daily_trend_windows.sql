-- Unrounded daily revenue with its moving averages, month to date and the value seven rows earlier.
WITH days AS (
    SELECT order_date, sum(quantity::DECIMAL(19, 0) * unit_price * (100 - discount_percent) * 0.01) AS revenue,
           (revenue * 1000000)::HUGEINT AS millionths
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE order_status = 'Completed'
    GROUP BY order_date
)
SELECT order_date, revenue, round(revenue, 2) AS daily_revenue,
       round(sum(millionths) OVER short // nullif(count(revenue) OVER short * 1000, 0) * 0.001, 2) AS moving_avg_7day,
       round(sum(millionths) OVER long // nullif(count(revenue) OVER long * 1000, 0) * 0.001, 2) AS moving_avg_30day,
       round(sum(revenue) OVER same_month, 2) AS month_running_total,
       lag(revenue, 7) OVER (ORDER BY order_date NULLS LAST) AS earlier_revenue
FROM days
WINDOW short AS (ORDER BY order_date NULLS LAST ROWS 6 PRECEDING),
       long AS (ORDER BY order_date NULLS LAST ROWS 29 PRECEDING),
       same_month AS (PARTITION BY year(order_date), month(order_date) ORDER BY order_date)
