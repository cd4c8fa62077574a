SELECT market_id, box_type, week + 7 AS next_week, box_orders AS box_orders_lag_1,
    lag(box_orders) OVER weeks AS box_orders_lag_2,
    CASE WHEN count(box_orders) OVER three = 3 THEN avg(box_orders) OVER three END AS rolling_forecast,
    CASE WHEN count(box_orders) OVER three = 3 THEN stddev_samp(box_orders) OVER three END AS volatility
FROM {{current_demand}}
WINDOW weeks AS (PARTITION BY market_id, box_type ORDER BY week), three AS (weeks ROWS 2 PRECEDING)
QUALIFY week = max(week) OVER (PARTITION BY market_id, box_type)
