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
), pop AS (
    SELECT * FROM orders
    WHERE order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved') AND order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00' AND order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
),
it AS (SELECT order_id, sum(price + freight_value) AS items_total FROM items GROUP BY 1),
pt AS (SELECT order_id, sum(payment_value) AS payments_total FROM pays GROUP BY 1),
res AS (
    SELECT pop.order_id, coalesce(it.items_total, 0)::DECIMAL(28,2) AS items_total, pt.payments_total::DECIMAL(28,2) AS payments_total,
           (pt.payments_total - coalesce(it.items_total, 0))::DECIMAL(28,2) AS diff,
           abs(pt.payments_total - coalesce(it.items_total, 0))::DECIMAL(28,2) AS abs_diff
    FROM pop JOIN it USING (order_id) JOIN pt USING (order_id)
),
s AS (SELECT sum(items_total) AS i, sum(payments_total) AS p, sum(diff) AS n, sum(abs_diff) AS a,
             count(*) FILTER (WHERE diff = 0) AS e, count(*) FILTER (WHERE abs_diff = 0.01) AS o,
             count(*) FILTER (WHERE abs_diff <= 0.01) AS w, count(*) FILTER (WHERE abs_diff > 0.01) AS l FROM res)
SELECT i::DECIMAL(28,2) AS items_total, p::DECIMAL(28,2) AS payments_total, n::DECIMAL(28,2) AS net_residual,
       a::DECIMAL(28,2) AS abs_residual,
       round(100 * n::DECIMAL(38,10) / p, 4)::DECIMAL(10,4) AS net_pct,
       round(100 * a::DECIMAL(38,10) / p, 4)::DECIMAL(10,4) AS abs_pct,
       e::BIGINT AS orders_exact, o::BIGINT AS orders_one_cent, w::BIGINT AS orders_within_cent, l::BIGINT AS orders_larger
FROM s
