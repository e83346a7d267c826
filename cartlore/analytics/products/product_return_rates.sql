-- Returns and cancellations per product, and the revenue they cost.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH lines AS (
    SELECT product_id, order_id, order_status,
           quantity::DECIMAL(19, 0) * unit_price * (100 - discount_percent) * 0.01 AS amount
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE order_status IN ('Completed', 'Returned', 'Cancelled')
), per_product AS (
    SELECT product_id, category,
           count(DISTINCT order_id) FILTER (order_status = 'Completed') AS completed_orders,
           count(DISTINCT order_id) FILTER (order_status = 'Returned') AS returned_orders,
           count(DISTINCT order_id) FILTER (order_status = 'Cancelled') AS cancelled_orders,
           round(coalesce(sum(amount) FILTER (order_status = 'Returned'), 0), 2) AS returned_revenue,
           round(coalesce(sum(amount) FILTER (order_status = 'Cancelled'), 0), 2) AS cancelled_revenue
    FROM lines JOIN products USING (product_id)
    GROUP BY product_id, category
)
SELECT *,
       round(returned_orders * 100000 // nullif(completed_orders + returned_orders, 0) * 0.001, 2)::DECIMAL(5, 2)
           AS return_rate
FROM per_product
