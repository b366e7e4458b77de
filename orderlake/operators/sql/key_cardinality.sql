SELECT 'purchases' AS table_name, 'order_id' AS key_columns, (SELECT count(*) FROM purchases)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM purchases))::BIGINT AS distinct_keys, ((SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM purchases)))::BIGINT AS surplus_rows
UNION ALL
SELECT 'purchases' AS table_name, 'customer_id' AS key_columns, (SELECT count(*) FROM purchases)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM purchases))::BIGINT AS distinct_keys, ((SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM purchases)))::BIGINT AS surplus_rows
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS key_columns, (SELECT count(*) FROM customers)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers))::BIGINT AS distinct_keys, ((SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers)))::BIGINT AS surplus_rows
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS key_columns, (SELECT count(*) FROM customers)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT customer_unique_id FROM customers))::BIGINT AS distinct_keys, ((SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT customer_unique_id FROM customers)))::BIGINT AS surplus_rows
UNION ALL
SELECT 'order_items' AS table_name, 'order_id,order_item_id' AS key_columns, (SELECT count(*) FROM order_items)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT order_id,order_item_id FROM order_items))::BIGINT AS distinct_keys, ((SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT order_id,order_item_id FROM order_items)))::BIGINT AS surplus_rows
UNION ALL
SELECT 'payments' AS table_name, 'order_id,payment_sequential' AS key_columns, (SELECT count(*) FROM payments)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT order_id,payment_sequential FROM payments))::BIGINT AS distinct_keys, ((SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT order_id,payment_sequential FROM payments)))::BIGINT AS surplus_rows
UNION ALL
SELECT 'reviews' AS table_name, 'review_id' AS key_columns, (SELECT count(*) FROM reviews)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT review_id FROM reviews))::BIGINT AS distinct_keys, ((SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT review_id FROM reviews)))::BIGINT AS surplus_rows
UNION ALL
SELECT 'reviews' AS table_name, 'order_id' AS key_columns, (SELECT count(*) FROM reviews)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM reviews))::BIGINT AS distinct_keys, ((SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM reviews)))::BIGINT AS surplus_rows
UNION ALL
SELECT 'reviews' AS table_name, 'review_id,order_id' AS key_columns, (SELECT count(*) FROM reviews)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT review_id,order_id FROM reviews))::BIGINT AS distinct_keys, ((SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT review_id,order_id FROM reviews)))::BIGINT AS surplus_rows
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS key_columns, (SELECT count(*) FROM products)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products))::BIGINT AS distinct_keys, ((SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products)))::BIGINT AS surplus_rows
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS key_columns, (SELECT count(*) FROM sellers)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers))::BIGINT AS distinct_keys, ((SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers)))::BIGINT AS surplus_rows
