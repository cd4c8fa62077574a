WITH dated AS (SELECT o_orderkey, o_custkey, date_trunc('week', o_orderdate)::DATE AS week FROM orders),
weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM dated),
products AS (SELECT DISTINCT p_brand, p_type FROM part WHERE p_brand IS NOT NULL AND p_type IS NOT NULL),
grid AS (SELECT unnest((SELECT list(week) FROM weeks)) AS week, p_brand, p_type FROM products),
sales AS (SELECT * FROM lineitem JOIN dated ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey)
SELECT week, p_brand AS brand, p_type AS box_type,
    coalesce(sum(if(isnan(l_quantity), NULL, l_quantity)), 0) AS box_orders,
    count(l_orderkey) AS n_lines,
    count(DISTINCT o_custkey) AS n_customers
FROM grid LEFT JOIN sales USING (week, p_brand, p_type)
GROUP BY ALL
