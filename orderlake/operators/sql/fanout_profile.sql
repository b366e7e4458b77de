SELECT 'order_items' AS child, count(*)::BIGINT AS parents, count(*) FILTER (WHERE n = 1)::BIGINT AS exactly_one, count(*) FILTER (WHERE n >= 2)::BIGINT AS several, round(100.0 * count(*) FILTER (WHERE n >= 2) / count(*), 2)::DECIMAL(5,2) AS several_pct, sum(n)::DOUBLE / count(*) AS mean_rows, max(n)::BIGINT AS max_rows FROM (SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id)
UNION ALL
SELECT 'payments' AS child, count(*)::BIGINT AS parents, count(*) FILTER (WHERE n = 1)::BIGINT AS exactly_one, count(*) FILTER (WHERE n >= 2)::BIGINT AS several, round(100.0 * count(*) FILTER (WHERE n >= 2) / count(*), 2)::DECIMAL(5,2) AS several_pct, sum(n)::DOUBLE / count(*) AS mean_rows, max(n)::BIGINT AS max_rows FROM (SELECT order_id, count(*) AS n FROM payments GROUP BY order_id)
UNION ALL
SELECT 'reviews' AS child, count(*)::BIGINT AS parents, count(*) FILTER (WHERE n = 1)::BIGINT AS exactly_one, count(*) FILTER (WHERE n >= 2)::BIGINT AS several, round(100.0 * count(*) FILTER (WHERE n >= 2) / count(*), 2)::DECIMAL(5,2) AS several_pct, sum(n)::DOUBLE / count(*) AS mean_rows, max(n)::BIGINT AS max_rows FROM (SELECT order_id, count(*) AS n FROM reviews GROUP BY order_id)
