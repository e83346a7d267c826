-- Rhythm, predicted next order and churn status of repeat customers, as of 2025-01-01.
WITH gaps AS (
    SELECT customer_id, order_date,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM shop_orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL
), rhythm AS (
    SELECT customer_id, count(*) AS total_orders,
           floor(avg(gap) + 0.5)::INT AS usual,
           floor(round(stddev_samp(gap), 9) + 0.5)::INT AS spread,
           min(order_date) AS earliest, max(order_date) AS latest,
           (DATE '2025-01-01' - max(order_date))::INT AS silence
    FROM gaps GROUP BY customer_id
)
SELECT customer_name, total_orders, usual AS avg_days_between_orders, spread AS stddev_days_between_orders,
       latest AS last_order_date, latest + usual AS predicted_next_order_date,
       silence AS days_since_last_order,
       CASE WHEN silence > usual + spread THEN 'Overdue - High Churn Risk'
            WHEN silence > usual THEN 'Due for Reorder'
            ELSE 'On Track' END AS customer_status
FROM rhythm JOIN customers USING (customer_id)
WHERE total_orders > 1
ORDER BY silence DESC NULLS FIRST, customer_id
