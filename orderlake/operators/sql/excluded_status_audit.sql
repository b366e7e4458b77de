WITH orders AS (
    SELECT order_id, customer_id, lower(trim(order_status)) AS order_status,
           CASE WHEN regexp_full_match(trim(order_purchase_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_purchase_timestamp), 4) <> '0000' THEN try_strptime(trim(order_purchase_timestamp), '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
           CASE WHEN regexp_full_match(trim(order_approved_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_approved_at), 4) <> '0000' THEN try_strptime(trim(order_approved_at), '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
           CASE WHEN regexp_full_match(trim(order_delivered_carrier_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_delivered_carrier_date), 4) <> '0000' THEN try_strptime(trim(order_delivered_carrier_date), '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
           CASE WHEN regexp_full_match(trim(order_delivered_customer_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_delivered_customer_date), 4) <> '0000' THEN try_strptime(trim(order_delivered_customer_date), '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
           CASE WHEN regexp_full_match(trim(order_estimated_delivery_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_estimated_delivery_date), 4) <> '0000' THEN try_strptime(trim(order_estimated_delivery_date), '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
    FROM purchases
), pays AS (
    SELECT order_id, CASE WHEN regexp_full_match(trim(payment_sequential), '[0-9]+') THEN try_cast(trim(payment_sequential) AS INTEGER) END AS payment_sequential, lower(trim(payment_type)) AS payment_type,
           CASE WHEN regexp_full_match(trim(payment_installments), '[0-9]+') THEN try_cast(trim(payment_installments) AS INTEGER) END AS payment_installments, CASE WHEN regexp_full_match(trim(payment_value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(payment_value) AS DECIMAL(18,2)) END AS payment_value
    FROM payments
),
pt AS (SELECT order_id, sum(payment_value) AS t FROM pays GROUP BY 1)
SELECT o.order_status, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL)::BIGINT AS with_delivery,
       count(pt.order_id)::BIGINT AS with_payment,
       count(pt.order_id) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL)::BIGINT AS with_both,
       coalesce(sum(pt.t), 0)::DECIMAL(28,2) AS amount_paid
FROM orders o LEFT JOIN pt USING (order_id)
WHERE NOT coalesce(o.order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved'), false)
GROUP BY o.order_status
