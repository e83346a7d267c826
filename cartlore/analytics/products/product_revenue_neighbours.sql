-- Each product's revenue beside that of its neighbours in its category.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), per_product AS (
    SELECT product_id, category, sum(amount) AS total_revenue
    FROM sold JOIN products USING (product_id) GROUP BY ALL
)
SELECT *,
       row_number() OVER ranking AS category_position,
       lag(total_revenue) OVER ranking AS prev_product_revenue,
       lead(total_revenue) OVER ranking AS next_product_revenue
FROM per_product
WINDOW ranking AS (PARTITION BY category ORDER BY total_revenue DESC NULLS FIRST, product_id)
