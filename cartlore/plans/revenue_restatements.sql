-- How each day's messages changed each month's revenue, by recomputing the whole shop at the close of every day.
WITH days AS (
    SELECT sent_at::DATE AS close_date FROM order_feed UNION SELECT sent_at::DATE FROM order_item_feed
), closes AS (
    SELECT close_date, close_date AS until, 1 AS sign FROM days UNION ALL SELECT close_date, close_date - 1, -1 FROM days
), headers AS (
    SELECT * FROM closes JOIN (SELECT * FROM shop_orders UNION ALL BY NAME SELECT * FROM order_feed)
        ON order_id IS NOT NULL AND coalesce(sent_at::DATE <= until, true)
    QUALIFY row_number() OVER (
        PARTITION BY close_date, sign, order_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
), lines AS (
    SELECT * FROM closes JOIN (SELECT * FROM order_items UNION ALL BY NAME SELECT * FROM order_item_feed)
        ON order_item_id IS NOT NULL AND coalesce(sent_at::DATE <= until, true)
    QUALIFY row_number() OVER (
        PARTITION BY close_date, sign, order_item_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
), sold AS (
    SELECT close_date, sign, order_id, date_trunc('month', order_date)::DATE AS sales_month,
           coalesce(quantity::DECIMAL(19, 0) * unit_price * (100 - discount_percent) * 0.01, 0) AS amount
    FROM headers JOIN lines USING (close_date, sign, order_id)
    WHERE order_status = 'Completed'
), contributions AS (
    SELECT close_date, sales_month, order_id,
           sum(if(sign = -1, amount, 0)) AS before, sum(if(sign = 1, amount, 0)) AS after
    FROM sold GROUP BY ALL
)
SELECT close_date, sales_month,
       count(*) FILTER (WHERE after != before) AS changed_orders,
       sum(before) AS previous_revenue,
       sum(greatest(after - before, 0)) AS revenue_added,
       sum(greatest(before - after, 0)) AS revenue_removed,
       sum(after) AS revenue
FROM contributions GROUP BY ALL HAVING changed_orders > 0
