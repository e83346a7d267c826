-- Moves between RFM segments from 2024-01-01 to 2025-01-01.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), measures AS (
    SELECT cutoff, customer_id, max(order_date) AS latest, count(DISTINCT order_id) AS placed,
           coalesce(sum(amount), 0) AS spent
    FROM sold JOIN customers USING (customer_id)
    JOIN (VALUES (DATE '2024-01-01'), (DATE '2025-01-01')) days(cutoff) ON order_date < cutoff
    GROUP BY ALL
), scored AS (
    SELECT cutoff, customer_id,
           6 - ntile(5) OVER (PARTITION BY cutoff ORDER BY latest DESC, customer_id) AS r,
           6 - ntile(5) OVER (PARTITION BY cutoff ORDER BY placed DESC, customer_id) AS f,
           6 - ntile(5) OVER (PARTITION BY cutoff ORDER BY spent DESC, customer_id) AS m
    FROM measures
), labelled AS (
    SELECT cutoff, customer_id,
           CASE WHEN least(r, f, m) >= 4 THEN 'Champions'
                WHEN least(r, f, m) >= 3 THEN 'Loyal Customers'
                WHEN r >= 4 AND f <= 2 THEN 'New Customers'
                WHEN r <= 2 AND least(f, m) >= 3 THEN 'At Risk'
                WHEN greatest(r, f) <= 2 THEN 'Lost Customers'
                WHEN m >= 4 THEN 'Big Spenders'
                ELSE 'Potential Loyalists' END AS segment
    FROM scored
), moves AS (
    SELECT coalesce(min(segment) FILTER (year(cutoff) = 2024), 'Not Yet Buying') AS from_segment,
           min(segment) FILTER (year(cutoff) = 2025) AS to_segment
    FROM labelled GROUP BY customer_id
)
SELECT from_segment, to_segment, count(*) AS customer_count FROM moves GROUP BY ALL
