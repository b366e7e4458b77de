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
), pop AS (
    SELECT * FROM orders
    WHERE order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved') AND order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00' AND order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
),
fo AS (
    SELECT p.*, c.customer_unique_id FROM pop p JOIN people c USING (customer_id)
),
fi AS (
    SELECT i.*, fo.order_purchase_timestamp, fo.customer_unique_id FROM items i JOIN fo USING (order_id)
    WHERE i.product_id IN (SELECT product_id FROM products) AND i.seller_id IN (SELECT seller_id FROM sellers)
),
-- Category lookup: misspelt English names fixed, then the rows the source lacks added.
lookup_src AS (
    SELECT lower(trim(product_category_name)) AS product_category_name,
           lower(trim(product_category_name_english)) AS english_raw
    FROM category_translation
),
lookup AS (
    SELECT product_category_name,
           CASE english_raw
                WHEN 'garden_furnture' THEN 'garden_furniture'
                WHEN 'home_comfrot' THEN 'home_comfort'
                WHEN 'constuction_materials' THEN 'construction_materials'
                WHEN 'musical_instrumnets' THEN 'musical_instruments'
                WHEN 'helth_supplements' THEN 'health_supplements'
                ELSE english_raw END AS english
    FROM lookup_src
    UNION ALL
    SELECT * FROM (VALUES ('smerdo_humi', 'smart_home'),
                          ('codshino_eppkoensiso_smekko', 'kitchen_appliances_small'),
                          ('unknown', 'unknown')) AS t(product_category_name, english)
),
prod AS (
    SELECT p.product_id, coalesce(l.english, 'unknown') AS category_name_english
    FROM products p
    LEFT JOIN lookup l ON l.product_category_name = coalesce(lower(trim(p.product_category_name)), 'unknown')
),
lines AS (
    SELECT fi.*, prod.category_name_english, year(fi.order_purchase_timestamp)::INTEGER AS year
    FROM fi JOIN prod USING (product_id)
),
o AS (SELECT category_name_english, year, count(DISTINCT order_id) AS n FROM lines GROUP BY 1, 2),
i AS (
    SELECT category_name_english, year, sum(price) AS gmv, count(*) AS items, sum(freight_value) AS fr
    FROM lines GROUP BY 1, 2
)
SELECT o.category_name_english, o.year, i.gmv::DECIMAL(28,2) AS total_gmv, o.n::BIGINT AS total_orders,
       coalesce(i.items, 0)::BIGINT AS total_items, i.gmv::DOUBLE / o.n AS aov,
       coalesce(i.items, 0)::DOUBLE / o.n AS items_per_order, i.fr::DECIMAL(28,2) AS freight_charged,
       (coalesce(i.gmv, 0) + coalesce(i.fr, 0))::DECIMAL(28,2) AS total_customer_paid
FROM o LEFT JOIN i USING (category_name_english, year)
