-- Accounts that share their email address with a lower customer id.
SELECT customer_id, min(customer_id) OVER (PARTITION BY address) AS original_customer_id, address
FROM (SELECT customer_id, lower(trim(email, ' ')) AS address FROM customers)
WHERE address != ''
QUALIFY customer_id != original_customer_id
