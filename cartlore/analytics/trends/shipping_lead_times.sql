-- Days from ordering to shipping by country and month, against a target of three days.
WITH placed AS (
    SELECT country, date_trunc('month', order_date)::DATE AS order_month, ship_date - order_date AS wait
    FROM shop_orders JOIN customers USING (customer_id)
    WHERE order_status = 'Completed' AND order_date IS NOT NULL
)
SELECT country, order_month, count(*) AS order_count,
       count(*) FILTER (wait IS NULL) AS unshipped_orders,
       count(*) FILTER (wait < 0) AS misdated_orders,
       quantile_cont(wait, 0.5) FILTER (wait >= 0) AS median_days,
       quantile_cont(wait, 0.95) FILTER (wait >= 0) AS p95_days,
       round(count(*) FILTER (wait BETWEEN 0 AND 3) * 100000
             // nullif(count(*) FILTER (wait >= 0), 0) * 0.001, 2) AS on_time_pct
FROM placed
GROUP BY country, order_month
