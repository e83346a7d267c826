-- Monthly revenue and its growth over the previous calendar month.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), months AS (
    SELECT date_trunc('month', order_date)::DATE AS sales_month, count(DISTINCT order_id) AS orders_count,
           sum(amount) AS earned
    FROM sold WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT a.sales_month, a.orders_count, round(a.earned, 2) AS revenue, round(b.earned, 2) AS previous_revenue,
       round(((a.earned - b.earned) * 1000000)::HUGEINT * 100000
             // nullif((b.earned * 1000000)::HUGEINT, 0) * 0.001, 2) AS growth_pct
FROM months a LEFT JOIN months b ON b.sales_month + INTERVAL 1 MONTH = a.sales_month
