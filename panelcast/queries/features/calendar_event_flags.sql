WITH weeks AS (
    SELECT market_id, week, false AS is_future,
        bool_or(is_marketing_week) AS recorded_marketing, bool_or(holiday_week) AS recorded_holiday
    FROM demand_history
    GROUP BY market_id, week
    UNION ALL
    SELECT market_id, max(week) + unnest([7, 14, 21, 28]), true, NULL, NULL FROM demand_history GROUP BY market_id
)
SELECT market_id, week, is_future,
    count(*) FILTER (event_type = 'marketing') > 0 AS planned_marketing,
    count(*) FILTER (event_type = 'holiday') > 0 AS planned_holiday,
    recorded_marketing, recorded_holiday,
    coalesce(planned_marketing <> recorded_marketing OR planned_holiday <> recorded_holiday, false) AS mismatch
FROM weeks
LEFT JOIN markets USING (market_id)
LEFT JOIN event_calendar event
    ON (event.territory IS NULL OR event.territory = markets.territory)
    AND coalesce(ends_on, starts_on) >= greatest(starts_on, week) AND starts_on <= week + 6
GROUP BY market_id, week, is_future, recorded_marketing, recorded_holiday
