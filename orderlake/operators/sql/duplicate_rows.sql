SELECT 'purchases' AS table_name, (SELECT count(*) FROM purchases)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases))::BIGINT AS distinct_rows, ((SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers))::BIGINT AS distinct_rows, ((SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))::BIGINT AS distinct_rows, ((SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM payments))::BIGINT AS distinct_rows, ((SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews))::BIGINT AS distinct_rows, ((SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM products))::BIGINT AS distinct_rows, ((SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers))::BIGINT AS distinct_rows, ((SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation))::BIGINT AS distinct_rows, ((SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'category_translation' AS table_name, (SELECT count(*) FROM category_translation)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation))::BIGINT AS distinct_rows, ((SELECT count(*) FROM category_translation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)))::BIGINT AS duplicate_rows
