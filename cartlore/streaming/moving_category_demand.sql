-- Lines, units and revenue per category in 24-hour windows that start every six hours.
WITH messages AS (
    SELECT DISTINCT *, quantity::DECIMAL(19, 0) * unit_price * (100 - discount_percent) * 0.01 AS amount
    FROM order_item_feed
), placed AS (
    SELECT category, quantity, amount,
           time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM messages JOIN products USING (product_id)
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, category, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, round(coalesce(sum(amount), 0), 2) AS revenue
FROM placed
GROUP BY window_start, category
