SELECT market_id, event_type,
    count(*) FILTER (in_event) AS flagged_rows,
    count(DISTINCT week) FILTER (in_event) AS flagged_weeks,
    count(box_orders) FILTER (in_event) AS event_count,
    avg(box_orders) FILTER (in_event) AS event_mean,
    stddev_samp(box_orders) FILTER (in_event) AS event_std,
    count(box_orders) FILTER (NOT in_event) AS base_count,
    avg(box_orders) FILTER (NOT in_event) AS base_mean,
    stddev_samp(box_orders) FILTER (NOT in_event) AS base_std,
    event_mean - base_mean AS effect,
    100 * effect / nullif(base_mean, 0) AS effect_pct
FROM {{history_by_event}}
GROUP BY market_id, event_type
