-- The distinct customers of each cohort who are active at each age; undated orders have a null age.
WITH placed AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_day
    FROM shop_orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL
)
SELECT date_trunc('month', first_day)::DATE AS cohort_month,
       date_diff('month', first_day, order_date)::INT AS months_since_cohort,
       count(DISTINCT customer_id) AS active_customers
FROM placed
WHERE first_day IS NOT NULL
GROUP BY ALL
