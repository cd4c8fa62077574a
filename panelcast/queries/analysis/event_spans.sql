SELECT market_id, week, event_type, week - 3 AS span_start, week + 3 AS span_end, weekly_mean, fortnightly_mean
FROM (SELECT DISTINCT market_id, week, event_type FROM {{history_by_event}} WHERE in_event)
JOIN {{history_weeks}} USING (market_id, week)
