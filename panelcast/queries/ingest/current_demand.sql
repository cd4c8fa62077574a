SELECT market_id, week, box_type, line_id, box_orders, weekly_subscribers, fortnightly_subscribers,
    is_marketing_week, holiday_week, count(*) OVER versions AS n_versions
FROM (SELECT DISTINCT * FROM {{load_raw_demand}} WHERE week IS NOT NULL AND box_type IS NOT NULL)
WINDOW versions AS (PARTITION BY market_id, week, box_type)
QUALIFY line_id = max(line_id) OVER versions
