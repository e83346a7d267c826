-- Sales for every combination of category, country and month.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), facts AS (
    SELECT category AS a, country AS b, strftime(order_date, '%Y-%m') AS c,
           order_id, customer_id, quantity, amount
    FROM sold JOIN products USING (product_id) JOIN customers USING (customer_id)
)
SELECT ifnull(a, 'ALL CATEGORIES') AS category, ifnull(b, 'ALL COUNTRIES') AS country,
       ifnull(c, 'ALL MONTHS') AS order_month,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS total_units_sold, round(sum(amount), 2) AS total_revenue,
       round((sum(amount) * 1000000)::HUGEINT // nullif(count(amount) * 1000, 0) * 0.001, 2) AS avg_order_value,
       grouping(a)::INT AS category_grouping, grouping(b)::INT AS country_grouping,
       grouping(c)::INT AS month_grouping
FROM facts
GROUP BY CUBE (a, b, c)
ORDER BY category_grouping, country_grouping, month_grouping, category, country, order_month,
         total_orders, unique_customers, total_units_sold NULLS FIRST, total_revenue NULLS FIRST, avg_order_value
