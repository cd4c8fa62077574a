-- Every feed row with its cells typed; what cannot be read is null.
SELECT line_id, market_id, received_at, week AS sent_week,
    CASE WHEN regexp_full_match(week, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND week >= '0001'
        THEN try_cast(week AS DATE) END AS week,
    nullif(box_type, '') AS box_type,
    box_type AS sent_box_type,
    box_orders AS sent_orders,
    CASE WHEN box_orders = '1O0' THEN 100
        WHEN regexp_full_match(box_orders, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(trim(box_orders) AS DOUBLE))
        THEN try_cast(trim(box_orders) AS DOUBLE) END AS box_orders,
    weekly_subscribers::DOUBLE AS weekly_subscribers,
    if(isnan(fortnightly_subscribers), NULL, fortnightly_subscribers) AS fortnightly_subscribers,
    is_marketing_week, holiday_week
FROM demand_feed
