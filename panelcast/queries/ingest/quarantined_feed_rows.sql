SELECT line_id, market_id, sent_week, box_type, box_orders, weekly_subscribers, fortnightly_subscribers,
    is_marketing_week, holiday_week,
    CASE WHEN box_type IS NOT NULL THEN 'unreadable_week'
        WHEN week IS NOT NULL THEN 'no_box_type'
        ELSE 'unreadable_week+no_box_type' END AS reason
FROM {{typed_feed}}
WHERE week IS NULL OR box_type IS NULL
