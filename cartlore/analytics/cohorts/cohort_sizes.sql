-- How many customers placed their first completed order in each month.
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM shop_orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort_month, count(*) AS cohort_size FROM cohorts WHERE cohort_month IS NOT NULL GROUP BY ALL
