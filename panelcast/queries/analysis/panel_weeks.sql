-- The weekly summary of a relation named panel.
SELECT *, CASE WHEN count(*) OVER three = 3 THEN stddev_samp(total_orders) OVER three END AS orders_std_3w
FROM (
    SELECT market_id, week, coalesce(sum(box_orders), 0) AS total_orders,
        avg(weekly_subscribers) AS weekly_mean, avg(fortnightly_subscribers) AS fortnightly_mean,
        bool_or(is_marketing_week) AS is_marketing_week, bool_or(holiday_week) AS holiday_week
    FROM panel
    GROUP BY market_id, week
)
WINDOW three AS (PARTITION BY market_id ORDER BY week ROWS 2 PRECEDING)
