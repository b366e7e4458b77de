WITH orders AS (
    SELECT order_id, customer_id, lower(trim(order_status)) AS order_status,
           CASE WHEN regexp_full_match(trim(order_purchase_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_purchase_timestamp), 4) <> '0000' THEN try_strptime(trim(order_purchase_timestamp), '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
           CASE WHEN regexp_full_match(trim(order_approved_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_approved_at), 4) <> '0000' THEN try_strptime(trim(order_approved_at), '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
           CASE WHEN regexp_full_match(trim(order_delivered_carrier_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_delivered_carrier_date), 4) <> '0000' THEN try_strptime(trim(order_delivered_carrier_date), '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
           CASE WHEN regexp_full_match(trim(order_delivered_customer_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_delivered_customer_date), 4) <> '0000' THEN try_strptime(trim(order_delivered_customer_date), '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
           CASE WHEN regexp_full_match(trim(order_estimated_delivery_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_estimated_delivery_date), 4) <> '0000' THEN try_strptime(trim(order_estimated_delivery_date), '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
    FROM purchases
), items AS (
    SELECT order_id, CASE WHEN regexp_full_match(trim(order_item_id), '[0-9]+') THEN try_cast(trim(order_item_id) AS INTEGER) END AS order_item_id, product_id, seller_id,
           CASE WHEN regexp_full_match(trim(shipping_limit_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(shipping_limit_date), 4) <> '0000' THEN try_strptime(trim(shipping_limit_date), '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date, CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(price) AS DECIMAL(18,2)) END AS price, CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(freight_value) AS DECIMAL(18,2)) END AS freight_value
    FROM order_items
), people AS (
    SELECT customer_id, min(customer_unique_id) AS customer_unique_id FROM customers GROUP BY customer_id
),
po AS (
    SELECT c.customer_unique_id AS person, o.order_id,
           coalesce(o.order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved'), false) AS s,
           coalesce(o.order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved'), false)
             AND coalesce(o.order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00' AND o.order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00', false)
             AND o.order_id IN (SELECT order_id FROM items) AS a
    FROM orders o JOIN people c USING (customer_id)
),
per AS (
    SELECT person, count(DISTINCT order_id) AS n_all, count(DISTINCT order_id) FILTER (WHERE s) AS n_s,
           count(DISTINCT order_id) FILTER (WHERE a) AS n_a
    FROM po GROUP BY person
),
r AS (
    SELECT 'all' AS population, count(*) FILTER (WHERE n_all >= 1) AS people, count(*) FILTER (WHERE n_all >= 2) AS repeaters FROM per
    UNION ALL SELECT 'in_scope', count(*) FILTER (WHERE n_s >= 1), count(*) FILTER (WHERE n_s >= 2) FROM per
    UNION ALL SELECT 'analytic', count(*) FILTER (WHERE n_a >= 1), count(*) FILTER (WHERE n_a >= 2) FROM per
)
SELECT population, people::BIGINT AS people, repeaters::BIGINT AS repeaters,
       round(100.0 * repeaters / people, 2)::DECIMAL(5,2) AS repeat_rate_pct
FROM r
