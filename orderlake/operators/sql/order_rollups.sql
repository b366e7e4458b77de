WITH items AS (
    SELECT order_id, CASE WHEN regexp_full_match(trim(order_item_id), '[0-9]+') THEN try_cast(trim(order_item_id) AS INTEGER) END AS order_item_id, product_id, seller_id,
           CASE WHEN regexp_full_match(trim(shipping_limit_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(shipping_limit_date), 4) <> '0000' THEN try_strptime(trim(shipping_limit_date), '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date, CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(price) AS DECIMAL(18,2)) END AS price, CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(freight_value) AS DECIMAL(18,2)) END AS freight_value
    FROM order_items
), pays AS (
    SELECT order_id, CASE WHEN regexp_full_match(trim(payment_sequential), '[0-9]+') THEN try_cast(trim(payment_sequential) AS INTEGER) END AS payment_sequential, lower(trim(payment_type)) AS payment_type,
           CASE WHEN regexp_full_match(trim(payment_installments), '[0-9]+') THEN try_cast(trim(payment_installments) AS INTEGER) END AS payment_installments, CASE WHEN regexp_full_match(trim(payment_value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(payment_value) AS DECIMAL(18,2)) END AS payment_value
    FROM payments
),
i AS (SELECT order_id, count(*) AS n, count(DISTINCT seller_id) AS s FROM items GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS t FROM pays GROUP BY 1)
SELECT o.order_id, coalesce(i.n, 0)::INTEGER AS item_count, coalesce(i.s, 0)::INTEGER AS seller_count,
       p.t::DECIMAL(18,2) AS payment_total
FROM purchases o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id)
