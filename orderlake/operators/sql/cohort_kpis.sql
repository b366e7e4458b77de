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
spend AS (SELECT order_id, sum(price) AS s FROM fi GROUP BY 1),
base AS (
    SELECT fo.customer_unique_id, max(order_purchase_timestamp) AS last_purchase_ts, count(*)::INTEGER AS frequency,
           sum(spend.s)::DECIMAL(18,2) AS monetary
    FROM fo LEFT JOIN spend USING (order_id) GROUP BY 1
),
ranked AS (
    SELECT *, floor(epoch(TIMESTAMP '2018-08-31 00:00:00' - last_purchase_ts) / 86400)::INTEGER AS recency_days,
           row_number() OVER (ORDER BY last_purchase_ts DESC, customer_unique_id) AS r_rank,
           row_number() OVER (ORDER BY monetary ASC NULLS FIRST, customer_unique_id) AS m_rank,
           count(*) OVER () AS n
    FROM base
),
scored AS (
    SELECT *,
           CASE WHEN r_rank <= floor(n * 1 / 5) THEN 5 WHEN r_rank <= floor(n * 2 / 5) THEN 4 WHEN r_rank <= floor(n * 3 / 5) THEN 3
                WHEN r_rank <= floor(n * 4 / 5) THEN 2 ELSE 1 END AS r_score,
           CASE WHEN m_rank <= floor(n * 1 / 5) THEN 1 WHEN m_rank <= floor(n * 2 / 5) THEN 2 WHEN m_rank <= floor(n * 3 / 5) THEN 3
                WHEN m_rank <= floor(n * 4 / 5) THEN 4 ELSE 5 END AS m_score
    FROM ranked
),
rfm AS (
    SELECT customer_unique_id, last_purchase_ts, recency_days, frequency, coalesce(monetary, 0)::DECIMAL(18,2) AS monetary,
           r_score::INTEGER AS r_score,
           CASE WHEN frequency >= 3 THEN '3+' WHEN frequency = 2 THEN '2' ELSE '1' END AS f_band,
           m_score::INTEGER AS m_score,
           CASE WHEN frequency >= 2 AND r_score >= 4 THEN 'Champions' WHEN frequency >= 2 AND r_score = 3 THEN 'Loyal'
                WHEN frequency >= 2 THEN 'At Risk' WHEN frequency = 1 AND r_score >= 4 THEN 'Recent one-time'
                WHEN frequency = 1 THEN 'Lapsed one-time' ELSE 'UNCLASSIFIED' END AS segment
    FROM scored
), hist AS (
    SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp
    FROM orders o JOIN people c USING (customer_id)
    WHERE o.order_status IN ('delivered', 'shipped', 'invoiced', 'processing', 'approved') AND o.order_purchase_timestamp IS NOT NULL
), assign AS (
    SELECT customer_unique_id, min(order_purchase_timestamp) AS first_purchase_ts FROM hist GROUP BY 1
),
cohorts AS (
    SELECT *, CASE WHEN first_purchase_ts < TIMESTAMP '2017-01-01 00:00:00' THEN 'pre-2017' ELSE strftime(first_purchase_ts, '%Y-%m') END AS cohort_month FROM assign
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts WHERE cohort_month <> 'pre-2017' GROUP BY 1),
act AS (
    SELECT c.cohort_month,
           ((year(h.order_purchase_timestamp) * 12 + month(h.order_purchase_timestamp)) - (year(c.first_purchase_ts) * 12 + month(c.first_purchase_ts)))::INTEGER AS month_offset,
           count(DISTINCT h.customer_unique_id) AS active_customers
    FROM hist h JOIN cohorts c USING (customer_unique_id) WHERE c.cohort_month <> 'pre-2017' GROUP BY 1, 2
),
cells AS (
    SELECT s.cohort_month, CAST(s.cohort_month || '-01' AS DATE) AS cohort_month_start, s.cohort_size, g.month_offset
    FROM sizes s,
         LATERAL (SELECT unnest(range(0, (2018 * 12 + 8) - (CAST(left(s.cohort_month, 4) AS INTEGER) * 12 + CAST(right(s.cohort_month, 2) AS INTEGER)) + 1)) AS month_offset) g
    WHERE (CAST(left(s.cohort_month, 4) AS INTEGER) * 12 + CAST(right(s.cohort_month, 2) AS INTEGER)) <= 2018 * 12 + 8
),
sentinel AS (
    SELECT count(*) AS n FROM rfm WHERE customer_unique_id IN (SELECT customer_unique_id FROM cohorts WHERE cohort_month = 'pre-2017')
),
ret AS (
SELECT c.cohort_month, c.cohort_month_start, c.month_offset::INTEGER AS month_offset, c.cohort_size::INTEGER AS cohort_size,
       coalesce(a.active_customers, 0)::INTEGER AS active_customers,
       round(100.0 * coalesce(a.active_customers, 0) / c.cohort_size, 4)::DECIMAL(7,4) AS retention_pct
FROM cells c LEFT JOIN act a ON a.cohort_month = c.cohort_month AND a.month_offset = c.month_offset
UNION ALL
SELECT 'pre-2017', NULL::DATE, 0, n::INTEGER, n::INTEGER, 100.0000::DECIMAL(7,4) FROM sentinel
)
SELECT month_offset, max(cohort_size)::INTEGER AS cohort_size, sum(active_customers)::BIGINT AS active_customers,
       avg(retention_pct)::DOUBLE AS retention_pct
FROM ret
WHERE cohort_month <> 'pre-2017'
GROUP BY 1
