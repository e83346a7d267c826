-- Unit economics of each sold product.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), per_product AS (
    SELECT product_id, product_name, category, subcategory, count(DISTINCT order_id) AS placed,
           sum(quantity)::BIGINT AS units, sum(amount) AS earned,
           sum(quantity::DECIMAL(19, 0) * cost_price) AS paid,
           sum(discount_percent) AS discounts, count(discount_percent) AS discounted
    FROM sold JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT product_id, placed AS times_ordered, units AS total_units_sold,
       round(earned, 2) AS total_revenue, paid AS total_cost,
       round((discounts * 1000000)::HUGEINT // nullif(discounted * 1000, 0) * 0.001, 2) AS avg_discount_rate,
       round(earned - paid, 2) AS gross_profit,
       round(((earned - paid) * 1000000)::HUGEINT * 100000
             // nullif((earned * 1000000)::HUGEINT, 0) * 0.001, 2) AS profit_margin_pct,
       round((earned * 1000000)::HUGEINT // nullif(placed * 1000, 0) * 0.001, 2) AS revenue_per_order
FROM per_product
