WITH weeks AS (
    SELECT market_id, week, coalesce(sum(box_orders), 0) AS total_orders,
        any_value(COLUMNS('subscribers|_week$') ORDER BY box_type)
    FROM {{demand_features}}
    GROUP BY market_id, week
),
filled AS (
    SELECT market_id, week, total_orders,
        coalesce(
            last_value(COLUMNS('subscribers|_week$') IGNORE NULLS) OVER forward,
            last_value(COLUMNS('subscribers|_week$') IGNORE NULLS) OVER backward),
        CASE WHEN row_number() OVER backward <= 4 THEN 'test' ELSE 'train' END AS split
    FROM weeks
    WINDOW forward AS (PARTITION BY market_id ORDER BY week), backward AS (PARTITION BY market_id ORDER BY week DESC)
)
SELECT market_id, week, total_orders, weekly_subscribers, fortnightly_subscribers, weekly_subscribers_lag_1,
    weekly_subscribers_lag_2, is_marketing_week, holiday_week, is_event_week, split
FROM filled
