-- The month of each customer's first completed order.
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM shop_orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT * FROM cohorts
