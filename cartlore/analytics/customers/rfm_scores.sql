-- RFM quintiles and segments by customer id, where the best fifth scores 1.
WITH scored AS (
    SELECT customer_id,
           ntile(5) OVER (ORDER BY max(order_date) DESC NULLS LAST, customer_id)::INT AS r,
           ntile(5) OVER (ORDER BY count(DISTINCT order_id) DESC, customer_id)::INT AS f,
           ntile(5) OVER (ORDER BY sum(quantity::DECIMAL(19, 0) * unit_price * (100 - discount_percent))
                          DESC NULLS FIRST, customer_id)::INT AS m
    FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)
    WHERE order_status = 'Completed'
    GROUP BY customer_id
)
SELECT customer_id, r AS recency_score, f AS frequency_score, m AS monetary_score, r + f + m AS rfm_total_score,
       CASE WHEN least(r, f, m) >= 4 THEN 'Champions'
            WHEN least(r, f, m) >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 AND f <= 2 THEN 'New Customers'
            WHEN r <= 2 AND least(f, m) >= 3 THEN 'At Risk'
            WHEN greatest(r, f) <= 2 THEN 'Lost Customers'
            WHEN m >= 4 THEN 'Big Spenders'
            ELSE 'Potential Loyalists' END AS rfm_segment
FROM scored
