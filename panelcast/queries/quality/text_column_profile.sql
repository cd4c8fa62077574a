WITH names AS (
    SELECT unnest(['week', 'box_type', 'box_orders', 'is_marketing_week', 'holiday_week']) AS column_name
),
texts AS (
    SELECT week, box_type, box_orders, is_marketing_week::VARCHAR AS is_marketing_week,
        holiday_week::VARCHAR AS holiday_week
    FROM demand_feed
),
counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (UNPIVOT texts ON COLUMNS(*) INTO NAME column_name VALUE value)
    GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM demand_feed) AS n_rows, coalesce(sum(n), 0)::BIGINT AS n_values,
    count(value) AS n_distinct, first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name
