-- How often each category follows each other from one order to the customer's next.
WITH purchases AS (
    SELECT * FROM shop_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), held AS (
    SELECT DISTINCT customer_id, category,
           dense_rank() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS nth
    FROM purchases JOIN order_items USING (order_id) JOIN products USING (product_id)
    WHERE category IS NOT NULL
), steps AS (
    SELECT a.customer_id, a.category AS from_category, b.category AS to_category,
           count(DISTINCT (a.customer_id, a.nth)) OVER (PARTITION BY a.category) AS departures
    FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.nth + 1 = b.nth
)
SELECT from_category, to_category, count(*) AS step_count, count(DISTINCT customer_id) AS customer_count,
       count(*) / min(departures) AS follow_rate
FROM steps GROUP BY from_category, to_category
