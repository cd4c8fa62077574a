WITH dated AS (
    SELECT o_orderkey, dense_rank() OVER (ORDER BY date_trunc('week', o_orderdate) DESC) AS age
    FROM orders
    WHERE o_orderdate IS NOT NULL
),
grid AS (SELECT p_type, unnest(range(1, 8)) AS age FROM (SELECT DISTINCT p_type FROM part WHERE p_type IS NOT NULL)),
sales AS (SELECT * FROM lineitem JOIN dated ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey),
weekly AS (
    SELECT p_type, age,
        CASE WHEN (SELECT max(age) FROM dated) >= 7 THEN coalesce(sum(if(isnan(l_quantity), NULL, l_quantity)), 0) END
            AS demand
    FROM grid LEFT JOIN sales USING (p_type, age)
    GROUP BY p_type, age
),
averages AS (SELECT p_type, avg(demand) AS rolling_forecast FROM weekly WHERE age > 4 GROUP BY p_type)
SELECT p_type AS box_type, rolling_forecast,
    sqrt(avg((demand - rolling_forecast) ^ 2)) AS rmse_roll, avg(abs(demand - rolling_forecast)) AS mae_roll
FROM weekly JOIN averages USING (p_type)
WHERE age <= 4
GROUP BY ALL
