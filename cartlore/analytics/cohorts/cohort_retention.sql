-- The share of each cohort that is active at each age; undated orders have a null age.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM shop_orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL
    GROUP BY customer_id
), sized AS (
    SELECT *, nullif(count(cohort_month) OVER (PARTITION BY cohort_month), 0) AS cohort_size FROM cohorts
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since_cohort,
           cohort_size, count(DISTINCT customer_id) AS active_customers
    FROM shop_orders JOIN sized USING (customer_id)
    WHERE order_status = 'Completed' AND cohort_month IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       round(active_customers * 100000 // nullif(cohort_size, 0) * 0.001, 2)::DECIMAL(5, 2) AS retention_rate
FROM cells
ORDER BY cohort_month, months_since_cohort NULLS LAST
