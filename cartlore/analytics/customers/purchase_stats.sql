-- Order count, first and last date, and rounded gap statistics per customer id.
WITH gaps AS (
    SELECT customer_id, order_date,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM shop_orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL
), rhythm AS (
    SELECT customer_id, count(*) AS total_orders,
           floor(avg(gap) + 0.5)::INT AS usual,
           floor(round(stddev_samp(gap), 9) + 0.5)::INT AS spread,
           min(order_date) AS earliest, max(order_date) AS latest
    FROM gaps GROUP BY customer_id
)
SELECT customer_id, total_orders, usual AS avg_days_between_orders, spread AS stddev_days_between_orders,
       earliest AS first_order_date, latest AS last_order_date
FROM rhythm
