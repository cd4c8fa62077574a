SELECT line_id, market_id, week, box_type, box_orders, weekly_subscribers, fortnightly_subscribers,
    is_marketing_week, holiday_week
FROM {{typed_feed}}
