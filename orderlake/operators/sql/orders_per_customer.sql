WITH people AS (
    SELECT customer_id, min(customer_unique_id) AS customer_unique_id FROM customers GROUP BY customer_id
),
per AS (SELECT c.customer_unique_id, count(DISTINCT p.order_id) AS n FROM purchases p JOIN people c USING (customer_id) GROUP BY 1)
SELECT n::BIGINT AS order_count, count(*)::BIGINT AS people FROM per GROUP BY 1
