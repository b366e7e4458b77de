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
), typed_reviews AS (
    SELECT review_id, order_id, CASE WHEN regexp_full_match(trim(review_score), '[0-9]+') THEN try_cast(trim(review_score) AS INTEGER) END AS review_score, CASE WHEN regexp_full_match(trim(review_creation_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(review_creation_date), 4) <> '0000' THEN try_strptime(trim(review_creation_date), '%Y-%m-%d %H:%M:%S') END AS review_creation_date, CASE WHEN regexp_full_match(trim(review_answer_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(review_answer_timestamp), 4) <> '0000' THEN try_strptime(trim(review_answer_timestamp), '%Y-%m-%d %H:%M:%S') END AS review_answer_timestamp
    FROM reviews
),
dedup AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC NULLS LAST,
                                     review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn
        FROM typed_reviews
    ) WHERE rn = 1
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
f AS (SELECT fo.*, d.review_score,
             CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
                  THEN CASE WHEN CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) THEN 1 ELSE 0 END END AS is_late
      FROM fo LEFT JOIN dedup d USING (order_id))
SELECT year(order_purchase_timestamp)::INTEGER AS year, avg(review_score)::DOUBLE AS avg_review_score,
       avg(review_score) FILTER (WHERE is_late = 1)::DOUBLE AS avg_review_late,
       avg(review_score) FILTER (WHERE is_late = 0)::DOUBLE AS avg_review_on_time,
       (avg(review_score) FILTER (WHERE is_late = 1) - avg(review_score) FILTER (WHERE is_late = 0))::DOUBLE AS late_review_gap
FROM f GROUP BY 1
