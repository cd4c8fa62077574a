WITH boxes AS (
    SELECT market_id, event_type, in_event, box_orders,
        quantile_cont(box_orders, 0.25) OVER pool AS q1,
        quantile_cont(box_orders, 0.5) OVER pool AS q2,
        quantile_cont(box_orders, 0.75) OVER pool AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence,
        q3 + 1.5 * (q3 - q1) AS high_fence
    FROM {{history_by_event}}
    WHERE box_orders IS NOT NULL AND in_event IS NOT NULL
    WINDOW pool AS (PARTITION BY market_id, event_type, in_event)
)
SELECT market_id, event_type, in_event, count(*) AS n_values, q1, q2, q3,
    min(box_orders) FILTER (box_orders BETWEEN low_fence AND high_fence) AS whisker_low,
    max(box_orders) FILTER (box_orders BETWEEN low_fence AND high_fence) AS whisker_high,
    count(*) FILTER (box_orders < low_fence) AS n_low,
    count(*) FILTER (box_orders > high_fence) AS n_high
FROM boxes
GROUP BY ALL
