-- Distinct buyers on each calendar day and over the trailing 7 and 30 days.
WITH purchases AS (
    SELECT * FROM shop_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS activity_date
    FROM purchases
)
SELECT activity_date,
       count(DISTINCT customer_id) FILTER (order_date = activity_date) AS active_1day,
       count(DISTINCT customer_id) FILTER (order_date >= activity_date - 6) AS active_7day,
       count(DISTINCT customer_id) AS active_30day
FROM days LEFT JOIN purchases ON order_date BETWEEN activity_date - 29 AND activity_date
GROUP BY ALL
