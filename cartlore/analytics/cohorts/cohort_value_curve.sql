-- Cumulative revenue per acquired customer, by cohort and age.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), purchases AS (
    SELECT * FROM shop_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM purchases GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size,
           date_diff('month', cohort_month, (SELECT max(order_date) FROM purchases)) AS oldest
    FROM cohorts GROUP BY cohort_month
), grid AS (
    SELECT cohort_month, unnest(generate_series(0, oldest))::INT AS months_since_cohort, cohort_size FROM sizes
), earned AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date) AS months_since_cohort,
           sum(amount) AS spent
    FROM sold JOIN cohorts USING (customer_id) GROUP BY ALL
), curve AS (
    SELECT grid.*, coalesce(spent, 0) AS own,
           sum(coalesce(spent, 0)) OVER (PARTITION BY cohort_month ORDER BY months_since_cohort) AS total
    FROM grid LEFT JOIN earned USING (cohort_month, months_since_cohort)
)
SELECT cohort_month, months_since_cohort, cohort_size,
       round(own, 2) AS revenue, round(total, 2) AS cumulative_revenue,
       round((total * 1000000)::HUGEINT // nullif(cohort_size * 1000, 0) * 0.001, 2) AS value_per_customer
FROM curve
