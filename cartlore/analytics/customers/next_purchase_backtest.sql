-- Monthly errors of predicting each order from the mean of the gaps before it.
WITH purchases AS (
    SELECT * FROM shop_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS gap
    FROM purchases
), misses AS (
    SELECT order_date, gap - floor(avg(gap) OVER earlier + 0.5) AS miss
    FROM gaps
    WINDOW earlier AS (
        PARTITION BY customer_id ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS prediction_count,
       avg(miss) AS mean_error_days, avg(abs(miss)) AS mean_absolute_error_days,
       count(*) FILTER (abs(miss) <= 7) AS within_7_days
FROM misses WHERE miss IS NOT NULL
GROUP BY ALL
