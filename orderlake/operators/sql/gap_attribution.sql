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
), pays AS (
    SELECT order_id, CASE WHEN regexp_full_match(trim(payment_sequential), '[0-9]+') THEN try_cast(trim(payment_sequential) AS INTEGER) END AS payment_sequential, lower(trim(payment_type)) AS payment_type,
           CASE WHEN regexp_full_match(trim(payment_installments), '[0-9]+') THEN try_cast(trim(payment_installments) AS INTEGER) END AS payment_installments, CASE WHEN regexp_full_match(trim(payment_value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(payment_value) AS DECIMAL(18,2)) END AS payment_value
    FROM payments
),
it AS (SELECT order_id, sum(price + freight_value) AS t FROM items GROUP BY 1),
pt AS (SELECT order_id, sum(payment_value) AS t FROM pays GROUP BY 1),
c AS (
    SELECT CASE WHEN it.order_id IS NULL THEN 'A'
                WHEN NOT coalesce(o.order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved'), false) THEN 'B'
                WHEN NOT coalesce(o.order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00' AND o.order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00', false) THEN 'C'
                ELSE 'D' END AS class, it.t AS items_t, pt.t AS pay_t
    FROM orders o LEFT JOIN it USING (order_id) LEFT JOIN pt USING (order_id)
),
x AS (SELECT 'X' AS class, count(*) AS orders, coalesce(sum(t), 0) AS p FROM pt WHERE order_id NOT IN (SELECT order_id FROM orders))
SELECT class, count(*)::BIGINT AS orders, coalesce(sum(pay_t), 0)::DECIMAL(28,2) AS payments_total,
       coalesce(sum(items_t), 0)::DECIMAL(28,2) AS items_total
FROM c GROUP BY 1
UNION ALL
SELECT class, orders::BIGINT, p::DECIMAL(28,2), 0::DECIMAL(28,2) FROM x WHERE orders > 0
