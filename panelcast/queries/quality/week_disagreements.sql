WITH cells AS (
    SELECT market_id, week, weekly_subscribers, fortnightly_subscribers,
        is_marketing_week::DOUBLE AS is_marketing_week, holiday_week::DOUBLE AS holiday_week
    FROM {{current_demand}}
)
SELECT market_id, week, column_name, count(*) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM (UNPIVOT cells ON COLUMNS(* EXCLUDE (market_id, week)) INTO NAME column_name VALUE value)
GROUP BY market_id, week, column_name
HAVING count(DISTINCT value) > 1
