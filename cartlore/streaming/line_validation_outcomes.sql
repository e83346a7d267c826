-- The verdict on each line message, with its revenue if it is accepted.
WITH judged AS (
    SELECT DISTINCT *,
           CASE WHEN order_item_id IS NULL THEN 'null_key'
                WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
                THEN 'unknown_product'
                WHEN quantity IS NULL OR unit_price IS NULL OR discount_percent IS NULL THEN 'unpriced'
                WHEN discount_percent < 0 OR discount_percent > 100 THEN 'bad_discount'
                ELSE 'accepted' END AS outcome
    FROM order_item_feed
)
SELECT message_id, outcome, order_item_id, order_id, product_id,
       CASE WHEN outcome = 'accepted'
            THEN quantity::DECIMAL(19, 0) * unit_price * (100 - discount_percent) * 0.01 END AS line_revenue
FROM judged
