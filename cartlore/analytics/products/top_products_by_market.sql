-- The ten products with the most revenue in each country and month.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), per_market AS (
    SELECT country, date_trunc('month', order_date)::DATE AS order_month, product_id, product_name,
           coalesce(sum(amount), 0) AS earned
    FROM sold JOIN products USING (product_id) JOIN customers USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT country, order_month,
       row_number() OVER (PARTITION BY country, order_month ORDER BY earned DESC, product_id)::INT AS position,
       product_id, product_name, round(earned, 2) AS revenue,
       earned::DOUBLE / nullif(sum(earned) OVER (PARTITION BY country, order_month), 0) AS market_share
FROM per_market
QUALIFY position <= 10
