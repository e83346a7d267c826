-- Completed orders that repeat the customer and both dates of one with a lower id.
WITH copies AS (
    SELECT order_id, min(order_id) OVER (PARTITION BY customer_id, order_date, ship_date) AS original_order_id,
           customer_id, order_date
    FROM shop_orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY order_id != original_order_id
), contents AS (
    SELECT order_id, list_sort(list([product_id, quantity, unit_price, discount_percent]::VARCHAR)) AS lines,
           sum(quantity::DECIMAL(19, 0) * unit_price * (100 - discount_percent) * 0.01) AS amount
    FROM order_items GROUP BY order_id
)
SELECT copies.*, round(own.amount, 2) AS order_revenue, own.lines IS NOT DISTINCT FROM original.lines AS same_lines
FROM copies
LEFT JOIN contents own ON own.order_id = copies.order_id
LEFT JOIN contents original ON original.order_id = copies.original_order_id
