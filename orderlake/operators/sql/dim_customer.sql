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
pop AS (
    SELECT * FROM orders
    WHERE order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved') AND order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00' AND order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
),
pts AS (
    SELECT right('00000' || trim(geolocation_zip_code_prefix), 5) AS zip,
           CASE WHEN regexp_full_match(trim(geolocation_lat), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(geolocation_lat) AS DECIMAL(10,6)) END AS lat, CASE WHEN regexp_full_match(trim(geolocation_lng), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(geolocation_lng) AS DECIMAL(10,6)) END AS lng
    FROM geolocation
),
v AS (SELECT zip, lat, lng, coalesce(lat BETWEEN -34 AND 5.5 AND lng BETWEEN -74 AND -32, false) AS ok FROM pts),
geo AS (
SELECT zip AS geolocation_zip_code_prefix,
       avg(lat) FILTER (WHERE ok)::DOUBLE AS geolocation_lat_avg,
       avg(lng) FILTER (WHERE ok)::DOUBLE AS geolocation_lng_avg,
       count(*) FILTER (WHERE ok)::INTEGER AS sample_count,
       count(*) FILTER (WHERE NOT ok)::INTEGER AS filtered_count,
       (count(*) FILTER (WHERE ok) = 0)::INTEGER AS is_coordinates_missing
FROM v GROUP BY zip
),
-- Each person's address, from the customer row of their latest population order.
addr AS (
    SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM (
        SELECT c.customer_unique_id,
               right('00000' || trim(c.customer_zip_code_prefix), 5) AS customer_zip_code_prefix,
               lower(trim(c.customer_city)) AS customer_city, upper(trim(c.customer_state)) AS customer_state,
               row_number() OVER (PARTITION BY c.customer_unique_id
                                  ORDER BY p.order_purchase_timestamp DESC, p.customer_id ASC) AS r
        FROM pop p JOIN customers c USING (customer_id)
    ) WHERE r = 1
)
SELECT row_number() OVER (ORDER BY a.customer_unique_id)::BIGINT AS customer_key, a.customer_unique_id,
       a.customer_zip_code_prefix, a.customer_city, a.customer_state,
       g.geolocation_lat_avg AS geolocation_lat, g.geolocation_lng_avg AS geolocation_lng,
       CASE WHEN g.geolocation_lat_avg IS NULL OR g.geolocation_lng_avg IS NULL THEN 1 ELSE 0 END::INTEGER AS coordinates_missing
FROM addr a
LEFT JOIN geo g ON g.geolocation_zip_code_prefix = a.customer_zip_code_prefix
