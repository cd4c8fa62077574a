-- The current rows, with missing fortnightly counts filled by their week's median.
SELECT market_id, week, box_type, box_orders, weekly_subscribers,
    coalesce(fortnightly_subscribers, median(fortnightly_subscribers) OVER (PARTITION BY market_id, week))
        AS fortnightly_subscribers,
    is_marketing_week, holiday_week
FROM {{current_demand}}
