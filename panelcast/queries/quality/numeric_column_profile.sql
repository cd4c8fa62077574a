WITH names AS (SELECT unnest(['box_orders', 'weekly_subscribers', 'fortnightly_subscribers']) AS column_name),
cells AS (
    SELECT line_id, column_name, value
    FROM {{load_raw_demand}}
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (box_orders, weekly_subscribers, fortnightly_subscribers))
)
SELECT column_name, count(line_id) AS n_rows, count(value) AS n_values, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
