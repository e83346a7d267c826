-- The cumulative revenue curve over products with positive revenue.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), per_product AS (
    SELECT product_id, sum(amount) AS earned
    FROM sold JOIN products USING (product_id) GROUP BY ALL HAVING earned > 0
)
SELECT product_id, round(earned, 2) AS total_revenue,
       row_number() OVER ranking AS position,
       row_number() OVER ranking / count(*) OVER () AS product_share,
       earned::DOUBLE / sum(earned) OVER () AS revenue_share,
       sum(earned) OVER ranking::DOUBLE / sum(earned) OVER () AS cumulative_revenue_share
FROM per_product
WINDOW ranking AS (ORDER BY earned DESC, product_id)
