SELECT *
FROM (
    SELECT line_id, market_id, week, box_type, box_orders, weekly_subscribers,
        if(isnan(fortnightly_subscribers), NULL, fortnightly_subscribers) AS fortnightly_subscribers,
        is_marketing_week, holiday_week
    FROM demand_feed
)
QUALIFY row_number() OVER (
    PARTITION BY market_id, week, box_type, box_orders, weekly_subscribers, fortnightly_subscribers,
        is_marketing_week, holiday_week
    ORDER BY line_id) > 1
