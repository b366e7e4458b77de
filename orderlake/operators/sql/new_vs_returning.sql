WITH orders AS (
    SELECT order_id, customer_id, lower(trim(order_status)) AS order_status,
           CASE WHEN regexp_full_match(trim(order_purchase_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_purchase_timestamp), 4) <> '0000' THEN try_strptime(trim(order_purchase_timestamp), '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
           CASE WHEN regexp_full_match(trim(order_approved_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_approved_at), 4) <> '0000' THEN try_strptime(trim(order_approved_at), '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
           CASE WHEN regexp_full_match(trim(order_delivered_carrier_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_delivered_carrier_date), 4) <> '0000' THEN try_strptime(trim(order_delivered_carrier_date), '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
           CASE WHEN regexp_full_match(trim(order_delivered_customer_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_delivered_customer_date), 4) <> '0000' THEN try_strptime(trim(order_delivered_customer_date), '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
           CASE WHEN regexp_full_match(trim(order_estimated_delivery_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_estimated_delivery_date), 4) <> '0000' THEN try_strptime(trim(order_estimated_delivery_date), '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
    FROM purchases
), people AS (
    SELECT customer_id, min(customer_unique_id) AS customer_unique_id FROM customers GROUP BY customer_id
),
hist AS (
    SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp
    FROM orders o JOIN people c USING (customer_id)
    WHERE o.order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved') AND o.order_purchase_timestamp IS NOT NULL
),
s AS (SELECT order_id, customer_unique_id,
             row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)::INTEGER AS customer_order_seq
      FROM hist),
pop AS (
    SELECT * FROM orders
    WHERE order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved') AND order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00' AND order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
),
fo AS (
    SELECT p.*, c.customer_unique_id FROM pop p JOIN people c USING (customer_id)
),
seq AS (SELECT order_id, customer_order_seq FROM s)
SELECT strftime(fo.order_purchase_timestamp, '%Y-%m') AS month_label,
       count(DISTINCT fo.customer_unique_id) FILTER (WHERE seq.customer_order_seq = 1)::BIGINT AS new_customers,
       count(DISTINCT fo.customer_unique_id) FILTER (WHERE seq.customer_order_seq > 1)::BIGINT AS returning_customers
FROM fo LEFT JOIN seq USING (order_id)
GROUP BY 1
