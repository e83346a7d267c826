-- The outcome, and if loaded the id and prices, of each incoming product.
WITH judged AS (
    SELECT DISTINCT *,
           CASE WHEN length(product_name) > 200 OR length(category) > 50 OR length(subcategory) > 50
                THEN 'too_long'
                WHEN NOT regexp_full_match(unit_price, ' *[+-]?0*[0-9]{1,8}([.][0-9]+)? *')
                  OR regexp_full_match(unit_price, ' *[+-]?0*99999999[.]99[5-9][0-9]* *')
                  OR NOT regexp_full_match(cost_price, ' *[+-]?0*[0-9]{1,8}([.][0-9]+)? *')
                  OR regexp_full_match(cost_price, ' *[+-]?0*99999999[.]99[5-9][0-9]* *')
                THEN 'bad_price'
                ELSE 'loaded' END AS outcome
    FROM new_products
)
SELECT message_id, outcome,
       CASE WHEN outcome = 'loaded' THEN (SELECT coalesce(max(product_id), 0) FROM products)
            + row_number() OVER (PARTITION BY outcome ORDER BY message_id) END AS product_id,
       product_name, category, subcategory,
       CASE WHEN outcome = 'loaded' THEN try_cast(unit_price AS DECIMAL(10, 2)) END AS unit_price,
       CASE WHEN outcome = 'loaded' THEN try_cast(cost_price AS DECIMAL(10, 2)) END AS cost_price
FROM judged
