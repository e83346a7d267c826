-- First-time, retained, reactivated and lapsed buyers of each calendar month.
WITH purchases AS (
    SELECT * FROM shop_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), buyers AS (
    SELECT list(DISTINCT date_trunc('month', order_date)::DATE) AS active FROM purchases GROUP BY customer_id
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH))::DATE
               AS activity_month
    FROM purchases
), states AS (
    SELECT activity_month, activity_month IN active AS now,
           (activity_month - INTERVAL 1 MONTH)::DATE IN active AS just_before,
           activity_month = list_min(active) AS is_first
    FROM months JOIN buyers ON list_min(active) <= activity_month
)
SELECT activity_month,
       count(*) FILTER (now) AS active_customers,
       count(*) FILTER (is_first) AS first_time_customers,
       count(*) FILTER (now AND just_before) AS retained_customers,
       count(*) FILTER (now AND NOT just_before AND NOT is_first) AS reactivated_customers,
       count(*) FILTER (just_before AND NOT now) AS lapsed_customers
FROM states GROUP BY ALL
