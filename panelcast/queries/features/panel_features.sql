-- The features of a relation named panel.
SELECT market_id, week, box_type, box_orders, weekly_subscribers, fortnightly_subscribers,
    panel.is_marketing_week::INTEGER AS is_marketing_week,
    panel.holiday_week::INTEGER AS holiday_week,
    lag(weekly_subscribers, 1) OVER series AS weekly_subscribers_lag_1,
    lag(weekly_subscribers, 2) OVER series AS weekly_subscribers_lag_2,
    lag(box_orders, 1) OVER series AS box_orders_lag_1,
    lag(box_orders, 2) OVER series AS box_orders_lag_2,
    CASE WHEN count(box_orders) OVER three = 3 THEN avg(box_orders) OVER three END AS box_orders_rollmean,
    CASE WHEN count(box_orders) OVER three = 3 THEN stddev_samp(box_orders) OVER three END AS box_orders_rollstd,
    panel.is_marketing_week::INTEGER + panel.holiday_week::INTEGER AS is_event_week,
    weekofyear(week)::INTEGER AS weekofyear,
    sin(2 * pi() * weekofyear(week) / 52) AS week_sin,
    cos(2 * pi() * weekofyear(week) / 52) AS week_cos,
    box_type || '_MKT_' || panel.is_marketing_week::INTEGER AS marketing_x_box,
    box_type || '_HOL_' || panel.holiday_week::INTEGER AS holiday_x_box,
    box_orders_rollstd AS box_orders_volatility
FROM panel
WINDOW series AS (PARTITION BY market_id, box_type ORDER BY week), three AS (series ROWS 2 PRECEDING)
