-- Each buyer's value, rank and status at every first of a month, each computed from the orders before it.
WITH placed AS (
    SELECT customer_id, order_date,
           coalesce((SELECT sum(quantity::DECIMAL(19, 0) * unit_price * (100 - discount_percent) * 0.01)
                     FROM order_items i WHERE i.order_id = o.order_id), 0) AS revenue,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS gap
    FROM shop_orders o JOIN customers USING (customer_id)
    WHERE order_status = 'Completed' AND order_date IS NOT NULL
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(order_date)), DATE '2025-01-01', INTERVAL 1 MONTH))::DATE
               AS snapshot_date
    FROM placed
), figures AS (
    SELECT customer_id, snapshot_date, count(*) AS total_orders, sum(revenue) AS value,
           snapshot_date - max(order_date) AS days_since_last_order,
           floor(avg(gap) + 0.5) AS mean, floor(stddev_samp(gap) + 0.5 + 1e-9) AS deviation
    FROM placed JOIN months ON order_date < snapshot_date
    GROUP BY customer_id, snapshot_date
)
SELECT customer_id, snapshot_date, total_orders, round(value, 2) AS lifetime_value,
       rank() OVER (PARTITION BY snapshot_date ORDER BY value DESC) AS clv_rank,
       days_since_last_order,
       CASE WHEN total_orders = 1 THEN NULL
            WHEN days_since_last_order > mean + deviation THEN 'Overdue - High Churn Risk'
            WHEN days_since_last_order > mean THEN 'Due for Reorder'
            ELSE 'On Track' END AS customer_status
FROM figures
