-- How many registered customers buy, and how soon, by registration month and segment.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH purchases AS (
    SELECT * FROM shop_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), waits AS (
    SELECT customer_id, customer_segment, date_trunc('month', registration_date)::DATE AS registration_month,
           min(CASE WHEN order_date < registration_date THEN 0 ELSE order_date - registration_date END) AS wait
    FROM customers LEFT JOIN purchases USING (customer_id)
    WHERE registration_date IS NOT NULL
    GROUP BY ALL
)
SELECT registration_month, customer_segment, count(*) AS registered_customers,
       count(wait) AS converted_customers, count(*) FILTER (wait <= 30) AS converted_within_30_days,
       round(count(wait) * 100000 // nullif(count(*), 0) * 0.001, 2)::DECIMAL(5, 2) AS conversion_rate,
       median(wait::DOUBLE) AS median_days_to_first_order
FROM waits
GROUP BY registration_month, customer_segment
