-- What each discount level gives away and what margin it leaves, per category.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), levels AS (
    SELECT category, discount_percent, count(*) AS line_count, sum(quantity)::BIGINT AS units,
           sum(amount) AS earned,
           sum(quantity::DECIMAL(19, 0) * sold.unit_price - amount) AS given,
           sum(amount - quantity::DECIMAL(19, 0) * cost_price) AS profit
    FROM sold JOIN products USING (product_id)
    WHERE amount IS NOT NULL AND cost_price IS NOT NULL
    GROUP BY ALL
)
SELECT category, discount_percent, line_count, units, round(earned, 2) AS revenue,
       round(given, 2) AS discount_given, round(profit, 2) AS gross_profit,
       round((profit * 1000000)::HUGEINT * 100000
             // nullif((earned * 1000000)::HUGEINT, 0) * 0.001, 2) AS profit_margin_pct
FROM levels
