-- The outcome, and if loaded the id, of each incoming customer.
WITH judged AS (
    SELECT DISTINCT *,
           CASE WHEN length(customer_name) > 100 OR length(email) > 100
                  OR length(country) > 50 OR length(customer_segment) > 20 THEN 'too_long'
                WHEN registration_date IS NULL THEN 'loaded'
                WHEN regexp_full_match(registration_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND year(try_cast(registration_date AS DATE)) >= 1 THEN 'loaded'
                ELSE 'bad_date' END AS outcome
    FROM new_customers
)
SELECT message_id, outcome,
       CASE WHEN outcome = 'loaded' THEN (SELECT coalesce(max(customer_id), 0) FROM customers)
            + row_number() OVER (PARTITION BY outcome ORDER BY message_id) END AS customer_id,
       customer_name, email,
       CASE WHEN outcome = 'loaded' THEN try_cast(registration_date AS DATE) END AS registration_date,
       country, customer_segment
FROM judged
