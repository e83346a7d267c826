-- Kaplan-Meier share of buyers without a second order, observed up to 2025-01-01.
WITH purchases AS (
    SELECT * FROM shop_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), buyers AS (
    SELECT customer_id, customer_segment, list(order_date ORDER BY order_date) AS dates
    FROM purchases JOIN customers USING (customer_id)
    WHERE order_date < DATE '2025-01-01'
    GROUP BY ALL
), steps AS (
    SELECT customer_segment, (coalesce(dates[2], DATE '2025-01-01') - dates[1])::INT AS duration_days,
           count(*) FILTER (len(dates) > 1) AS repurchased, count(*) FILTER (len(dates) = 1) AS censored
    FROM buyers GROUP BY ALL
), risks AS (
    SELECT customer_segment, duration_days,
           sum(repurchased + censored) OVER (PARTITION BY customer_segment ORDER BY duration_days DESC)::BIGINT
               AS at_risk,
           repurchased, censored
    FROM steps
)
SELECT *,
       product(1 - repurchased / at_risk) OVER (PARTITION BY customer_segment ORDER BY duration_days) AS survival
FROM risks
