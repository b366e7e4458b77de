WITH orders AS (
    SELECT order_id, customer_id, lower(trim(order_status)) AS order_status,
           CASE WHEN regexp_full_match(trim(order_purchase_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_purchase_timestamp), 4) <> '0000' THEN try_strptime(trim(order_purchase_timestamp), '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
           CASE WHEN regexp_full_match(trim(order_approved_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_approved_at), 4) <> '0000' THEN try_strptime(trim(order_approved_at), '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
           CASE WHEN regexp_full_match(trim(order_delivered_carrier_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_delivered_carrier_date), 4) <> '0000' THEN try_strptime(trim(order_delivered_carrier_date), '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
           CASE WHEN regexp_full_match(trim(order_delivered_customer_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_delivered_customer_date), 4) <> '0000' THEN try_strptime(trim(order_delivered_customer_date), '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
           CASE WHEN regexp_full_match(trim(order_estimated_delivery_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_estimated_delivery_date), 4) <> '0000' THEN try_strptime(trim(order_estimated_delivery_date), '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
    FROM purchases
), pop AS (
    SELECT * FROM orders
    WHERE order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved') AND order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00' AND order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
),
f AS (SELECT *, CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
                     THEN CASE WHEN CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) THEN 1 ELSE 0 END END AS is_late
      FROM pop)
SELECT count(*) FILTER (WHERE order_estimated_delivery_date IS NOT NULL AND strftime(order_estimated_delivery_date, '%H:%M:%S') <> '00:00:00')::BIGINT AS non_midnight_estimates,
       count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date)::BIGINT AS late_by_timestamp,
       count(*) FILTER (WHERE is_late = 1)::BIGINT AS late_by_date,
       count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL)::BIGINT AS delivered_without_date,
       count(is_late)::BIGINT AS measurable,
       (count(*) FILTER (WHERE is_late = 1))::DOUBLE / nullif(count(is_late), 0) AS late_rate
FROM f
