SELECT market_id, week, box_type, line_id,
    count(fortnightly_subscribers) OVER same_week AS n_donors,
    median(fortnightly_subscribers) OVER same_week AS imputed_value
FROM {{current_demand}}
WINDOW same_week AS (PARTITION BY market_id, week)
QUALIFY fortnightly_subscribers IS NULL
