-- Sold lines with their customer, product, exact revenue and cost.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
)
SELECT order_item_id, order_id, order_date, strftime(order_date, '%Y-%m') AS order_month,
       customer_id, country, customer_segment, product_id, category, quantity,
       amount AS line_revenue, quantity::DECIMAL(19, 0) * cost_price AS line_cost
FROM sold JOIN products USING (product_id) JOIN customers USING (customer_id)
