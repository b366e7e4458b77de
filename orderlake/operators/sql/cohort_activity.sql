WITH orders AS (
    SELECT order_id, customer_id, lower(trim(order_status)) AS order_status,
           CASE WHEN regexp_full_match(trim(order_purchase_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_purchase_timestamp), 4) <> '0000' THEN try_strptime(trim(order_purchase_timestamp), '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
           CASE WHEN regexp_full_match(trim(order_approved_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_approved_at), 4) <> '0000' THEN try_strptime(trim(order_approved_at), '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
           CASE WHEN regexp_full_match(trim(order_delivered_carrier_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_delivered_carrier_date), 4) <> '0000' THEN try_strptime(trim(order_delivered_carrier_date), '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
           CASE WHEN regexp_full_match(trim(order_delivered_customer_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_delivered_customer_date), 4) <> '0000' THEN try_strptime(trim(order_delivered_customer_date), '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
           CASE WHEN regexp_full_match(trim(order_estimated_delivery_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(order_estimated_delivery_date), 4) <> '0000' THEN try_strptime(trim(order_estimated_delivery_date), '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
    FROM purchases
), people AS (
    SELECT customer_id, min(customer_unique_id) AS customer_unique_id FROM customers GROUP BY customer_id
),
hist AS (
    SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp
    FROM orders o JOIN people c USING (customer_id)
    WHERE o.order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved') AND o.order_purchase_timestamp IS NOT NULL
),
assign AS (
    SELECT customer_unique_id, min(order_purchase_timestamp) AS first_purchase_ts FROM hist GROUP BY 1
),
cohorts AS (
    SELECT *, CASE WHEN first_purchase_ts < TIMESTAMP '2017-01-01 00:00:00' THEN 'pre-2017' ELSE strftime(first_purchase_ts, '%Y-%m') END AS cohort_month FROM assign
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts WHERE cohort_month <> 'pre-2017' GROUP BY 1),
act AS (
    SELECT c.cohort_month,
           ((year(h.order_purchase_timestamp) * 12 + month(h.order_purchase_timestamp)) - (year(c.first_purchase_ts) * 12 + month(c.first_purchase_ts)))::INTEGER AS month_offset,
           count(DISTINCT h.customer_unique_id) AS active_customers
    FROM hist h JOIN cohorts c USING (customer_unique_id) WHERE c.cohort_month <> 'pre-2017' GROUP BY 1, 2
)
SELECT a.cohort_month, a.month_offset, s.cohort_size::BIGINT AS cohort_size, a.active_customers::BIGINT AS active_customers
FROM act a JOIN sizes s USING (cohort_month)
