-- Mean and interpolated percentiles of order value per country.
-- Ratios are divided as integers and cut to three places, so that rounding them is exact.
WITH sold AS (
    SELECT i.*, o.customer_id, o.order_date,
           i.quantity::DECIMAL(19, 0) * i.unit_price * (100 - i.discount_percent) * 0.01 AS amount
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.order_status = 'Completed'
), per_order AS (
    SELECT country, order_id, sum(amount) AS spent
    FROM sold JOIN customers USING (customer_id)
    GROUP BY ALL HAVING spent IS NOT NULL
), sorted AS (
    SELECT country, count(*) AS n, sum(spent) AS total, list(spent ORDER BY spent) AS v
    FROM per_order GROUP BY country
)
SELECT country, n AS order_count,
       round((total * 1000000)::HUGEINT // nullif(n * 1000, 0) * 0.001, 2) AS mean_value,
       round(v[floor(0.25 * (n - 1))::BIGINT + 1] * (1 - 0.25 * (n - 1) % 1)
           + v[ceil(0.25 * (n - 1))::BIGINT + 1] * (0.25 * (n - 1) % 1), 2) AS p25,
       round(v[floor(0.50 * (n - 1))::BIGINT + 1] * (1 - 0.50 * (n - 1) % 1)
           + v[ceil(0.50 * (n - 1))::BIGINT + 1] * (0.50 * (n - 1) % 1), 2) AS p50,
       round(v[floor(0.75 * (n - 1))::BIGINT + 1] * (1 - 0.75 * (n - 1) % 1)
           + v[ceil(0.75 * (n - 1))::BIGINT + 1] * (0.75 * (n - 1) % 1), 2) AS p75,
       round(v[floor(0.95 * (n - 1))::BIGINT + 1] * (1 - 0.95 * (n - 1) % 1)
           + v[ceil(0.95 * (n - 1))::BIGINT + 1] * (0.95 * (n - 1) % 1), 2) AS p95
FROM sorted
