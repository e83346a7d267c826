-- RFM quintiles and segments as of 2025-01-01, where the best fifth scores 5.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), measures AS (
    SELECT customer_id, customer_name, customer_segment, max(order_date) AS last_order_date,
           (DATE '2025-01-01' - max(order_date))::INT AS days_since_last_order,
           count(DISTINCT order_id) AS total_orders, sum(amount) AS spent
    FROM sold JOIN customers USING (customer_id)
    GROUP BY customer_id, customer_name, customer_segment
), scored AS (
    SELECT *,
           6 - ntile(5) OVER (ORDER BY days_since_last_order NULLS LAST, customer_id)::INT AS r,
           6 - ntile(5) OVER (ORDER BY total_orders DESC, customer_id)::INT AS f,
           6 - ntile(5) OVER (ORDER BY spent DESC NULLS FIRST, customer_id)::INT AS m
    FROM measures
)
SELECT customer_id, total_orders, last_order_date, days_since_last_order, round(spent, 2) AS total_spent,
       r AS recency_score, f AS frequency_score, m AS monetary_score, r + f + m AS rfm_total_score,
       CASE WHEN least(r, f, m) >= 4 THEN 'Champions'
            WHEN least(r, f, m) >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 AND f <= 2 THEN 'New Customers'
            WHEN r <= 2 AND least(f, m) >= 3 THEN 'At Risk'
            WHEN greatest(r, f) <= 2 THEN 'Lost Customers'
            WHEN m >= 4 THEN 'Big Spenders'
            ELSE 'Potential Loyalists' END AS rfm_segment
FROM scored
