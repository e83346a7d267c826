-- Each completed order with its customer's cohort and its age in calendar months.
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM shop_orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL
    GROUP BY customer_id
), sized AS (
    SELECT *, nullif(count(cohort_month) OVER (PARTITION BY cohort_month), 0) AS cohort_size FROM cohorts
)
SELECT order_id, customer_id, cohort_month, date_trunc('month', order_date)::DATE AS activity_month,
       date_diff('month', cohort_month, order_date)::INT AS months_since_cohort, cohort_size
FROM shop_orders JOIN sized USING (customer_id)
WHERE order_status = 'Completed'
