SELECT customer_id, customer_unique_id,
       right('00000' || trim(customer_zip_code_prefix), 5) AS customer_zip_code_prefix,
       lower(trim(customer_city)) AS customer_city, upper(trim(customer_state)) AS customer_state
FROM customers
