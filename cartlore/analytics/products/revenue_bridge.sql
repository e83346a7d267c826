-- Each category's change in revenue from 2023 to 2024, split into volume, price and assortment.
WITH sold AS (
    SELECT product_id, category, year(order_date) AS y, quantity,
           quantity::DECIMAL(19, 0) * i.unit_price * (100 - discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders USING (order_id) JOIN products USING (product_id)
    WHERE order_status = 'Completed' AND year(order_date) IN (2023, 2024)
), per_product AS (
    SELECT category,
           sum(if(y = 2023, quantity, 0)) AS u0, sum(if(y = 2023, amount, 0)) AS r0,
           sum(if(y = 2024, quantity, 0)) AS u1, sum(if(y = 2024, amount, 0)) AS r1
    FROM sold WHERE amount IS NOT NULL GROUP BY product_id, category
), effects AS (
    SELECT *, u0 > 0 AND u1 > 0 AS kept,
           round((u1 - u0) * (r0 * 1000000)::HUGEINT // nullif(u0 * 1000, 0) * 0.001, 2) AS volume
    FROM per_product
)
SELECT category, round(sum(r0), 2) AS previous_revenue,
       sum(if(kept, volume, 0)) AS volume_effect,
       round(sum(if(kept, r1 - r0 - volume, 0)), 2) AS price_effect,
       round(sum(if(kept, 0, r1 - r0)), 2) AS assortment_effect,
       round(sum(r1), 2) AS revenue
FROM effects
GROUP BY category
