WITH typed AS (
    SELECT order_id, CASE WHEN regexp_full_match(trim(order_item_id), '[0-9]+') THEN try_cast(trim(order_item_id) AS INTEGER) END AS order_item_id, product_id, seller_id,
           CASE WHEN regexp_full_match(trim(shipping_limit_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(shipping_limit_date), 4) <> '0000' THEN try_strptime(trim(shipping_limit_date), '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date, CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(price) AS DECIMAL(18,2)) END AS price, CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(freight_value) AS DECIMAL(18,2)) END AS freight_value
    FROM order_items
)
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       CASE WHEN shipping_limit_date > TIMESTAMP '2018-12-31 00:00:00' THEN 1 ELSE 0 END::INTEGER AS flag_shipping_limit_anomaly
FROM typed
