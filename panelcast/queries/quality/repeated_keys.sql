SELECT market_id, week, box_type,
    count(DISTINCT line_id) AS n_versions,
    count(DISTINCT (box_orders, weekly_subscribers, fortnightly_subscribers, is_marketing_week, holiday_week)) > 1
        AS conflicting,
    first(box_orders ORDER BY line_id) AS first_orders,
    last(box_orders ORDER BY line_id) AS last_orders,
    last_orders - first_orders AS revision
FROM {{typed_feed}}
WHERE week IS NOT NULL AND box_type IS NOT NULL
GROUP BY market_id, week, box_type
HAVING n_versions > 1
