WITH weeks AS (
    SELECT market_id, week, sum(box_orders) AS total, bool_or(is_marketing_week) AS marketing,
        bool_or(holiday_week) AS holiday
    FROM {{typed_history}}
    GROUP BY market_id, week
    HAVING count(box_orders) > 0
),
compared AS (
    SELECT own.*, territory, (
        SELECT avg(total) FROM weeks near
        WHERE near.market_id = own.market_id AND abs(near.week - own.week) <= 28 AND NOT marketing AND NOT holiday
    ) AS baseline
    FROM weeks own LEFT JOIN markets USING (market_id)
),
covered AS (
    SELECT event_id, event_type, market_id, total, baseline,
        baseline IS NOT NULL
            AND marketing = (event_type = 'marketing') AND holiday = (event_type = 'holiday') AS measured
    FROM event_calendar event
    LEFT JOIN compared ON (event.territory IS NULL OR event.territory = compared.territory)
        AND week BETWEEN starts_on - 6 AND coalesce(ends_on, starts_on)
    WHERE event_type IN ('marketing', 'holiday') AND coalesce(ends_on, starts_on) >= starts_on
)
SELECT event_id, event_type, count(market_id) AS n_planned, count(*) FILTER (measured) AS n_measured,
    count(DISTINCT market_id) FILTER (measured) AS n_markets,
    sum(total) FILTER (measured) AS actual_orders, sum(baseline) FILTER (measured) AS baseline_orders,
    actual_orders / nullif(baseline_orders, 0) - 1 AS uplift
FROM covered
GROUP BY event_id, event_type
