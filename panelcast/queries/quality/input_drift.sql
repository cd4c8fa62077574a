WITH samples AS (
    SELECT market_id, false AS is_recent, box_orders, weekly_subscribers, fortnightly_subscribers
    FROM {{typed_history}}
    UNION ALL
    SELECT market_id, true, box_orders, weekly_subscribers, fortnightly_subscribers FROM {{current_demand}}
),
fractions AS (
    SELECT market_id, column_name, is_recent, value,
        count(value) FILTER (is_recent) OVER up_to / nullif(count(value) FILTER (is_recent) OVER whole, 0)
        - count(value) FILTER (NOT is_recent) OVER up_to / nullif(count(value) FILTER (NOT is_recent) OVER whole, 0)
            AS gap
    FROM samples
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (box_orders, weekly_subscribers, fortnightly_subscribers))
    WINDOW whole AS (PARTITION BY market_id, column_name), up_to AS (whole ORDER BY value)
)
SELECT market_id, column_name,
    count(value) FILTER (NOT is_recent) AS n_past, count(value) FILTER (is_recent) AS n_recent,
    avg(value) FILTER (NOT is_recent) AS mean_past, avg(value) FILTER (is_recent) AS mean_recent,
    max(abs(gap)) AS max_gap
FROM fractions
GROUP BY ALL
