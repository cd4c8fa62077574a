WITH levels AS (
    SELECT *,
        last_value(weekly_mean IGNORE NULLS) OVER market AS weekly,
        last_value(fortnightly_mean IGNORE NULLS) OVER market AS fortnightly
    FROM {{history_weeks}}
    WINDOW market AS (PARTITION BY market_id ORDER BY week)
)
SELECT market_id, week, total_orders, weekly_mean, fortnightly_mean,
    weekly / nullif(lag(weekly) OVER weeks, 0) - 1 AS weekly_change,
    fortnightly / nullif(lag(fortnightly) OVER weeks, 0) - 1 AS fortnightly_change,
    orders_std_3w, is_marketing_week, holiday_week
FROM levels
WINDOW weeks AS (PARTITION BY market_id ORDER BY week)
