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
),
flags AS (
    SELECT o.*, o.order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved') AND o.order_status IS NOT NULL AS s2,
           coalesce(o.order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved'), false) AND coalesce(o.order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00' AND o.order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00', false) AS s3,
           o.order_id IN (SELECT order_id FROM items) AS has_items
    FROM orders o
),
lost AS (
    SELECT CASE WHEN NOT coalesce(s2, false) THEN 'in_scope' WHEN NOT s3 THEN 'in_window'
                WHEN NOT has_items THEN 'has_items' END AS lost_at,
           order_status, order_purchase_timestamp
    FROM flags
)
SELECT lost_at,
       CASE WHEN lost_at = 'in_window' THEN strftime(order_purchase_timestamp, '%Y-%m') ELSE order_status END AS detail,
       count(*)::BIGINT AS orders
FROM lost WHERE lost_at IS NOT NULL GROUP BY 1, 2
