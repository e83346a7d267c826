-- Order history, lifetime value and favourite category of every customer.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), history AS (
    SELECT customer_id, country, customer_segment,
           count(*) FILTER (order_status = 'Completed') AS completed_orders,
           count(*) FILTER (order_status = 'Returned') AS returned_orders,
           count(*) FILTER (order_status = 'Cancelled') AS cancelled_orders,
           min(order_date) FILTER (order_status = 'Completed') AS first_order_date,
           max(order_date) FILTER (order_status = 'Completed') AS last_order_date
    FROM customers LEFT JOIN shop_orders USING (customer_id)
    GROUP BY ALL
), spend AS (
    SELECT customer_id, sum(amount) AS spent, count(DISTINCT product_id) AS bought FROM sold GROUP BY ALL
), favourites AS (
    SELECT customer_id, category
    FROM sold JOIN products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY coalesce(sum(amount), 0) DESC, category) = 1
)
SELECT history.*, round(coalesce(spent, 0), 2) AS lifetime_value,
       coalesce(bought, 0) AS distinct_products, category AS favourite_category
FROM history LEFT JOIN spend USING (customer_id) LEFT JOIN favourites USING (customer_id)
