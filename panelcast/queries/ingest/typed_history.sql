-- The history with NaN as null.
SELECT market_id, week, box_type,
    if(isnan(box_orders), NULL, box_orders) AS box_orders,
    if(isnan(weekly_subscribers), NULL, weekly_subscribers) AS weekly_subscribers,
    if(isnan(fortnightly_subscribers), NULL, fortnightly_subscribers) AS fortnightly_subscribers,
    is_marketing_week, holiday_week
FROM demand_history
