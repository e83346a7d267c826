-- Orders after a pause longer than the mean plus deviation of the customer's earlier gaps.
WITH purchases AS (
    SELECT * FROM shop_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), gaps AS (
    SELECT order_id, customer_id, order_date, (order_date - lag(order_date) OVER history)::INT AS gap_days
    FROM purchases
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
)
SELECT *,
       floor(avg(gap_days) OVER earlier + 0.5)::INT AS usual_gap_days,
       floor(round(stddev_samp(gap_days) OVER earlier, 9) + 0.5)::INT AS gap_deviation_days
FROM gaps
WINDOW earlier AS (
    PARTITION BY customer_id ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY gap_days > usual_gap_days + gap_deviation_days
