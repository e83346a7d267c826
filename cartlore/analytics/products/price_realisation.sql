-- From the value of sales at list prices down to revenue, per category and month.
WITH totals AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month,
           sum(quantity::DECIMAL(19, 0) * p.unit_price) AS listed,
           sum(quantity::DECIMAL(19, 0) * i.unit_price) AS charged,
           sum(quantity::DECIMAL(19, 0) * i.unit_price * (100 - discount_percent) * 0.01) AS earned
    FROM order_items i JOIN shop_orders USING (order_id) JOIN products p USING (product_id)
    WHERE order_status = 'Completed' AND order_date IS NOT NULL AND p.unit_price IS NOT NULL
      AND quantity IS NOT NULL AND i.unit_price IS NOT NULL AND discount_percent IS NOT NULL
    GROUP BY ALL
)
SELECT category, order_month, listed AS list_value, listed - charged AS price_gap,
       round(charged - earned, 2) AS discount_given, round(earned, 2) AS revenue,
       round((earned * 1000000)::HUGEINT * 100000
             // nullif((listed * 1000000)::HUGEINT, 0) * 0.001, 2) AS realisation_pct
FROM totals
