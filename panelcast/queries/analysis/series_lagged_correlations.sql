WITH shifted AS (
    SELECT market_id, box_type, box_orders,
        [weekly_subscribers, lag(weekly_subscribers, 1) OVER weeks, lag(weekly_subscribers, 2) OVER weeks,
            lag(box_orders, 1) OVER weeks, lag(box_orders, 2) OVER weeks] AS shifts
    FROM {{typed_history}}
    WINDOW weeks AS (PARTITION BY market_id, box_type ORDER BY week)
)
SELECT market_id, box_type, predictor, lag_rows, count(box_orders + x) AS n_pairs,
    nullif(corr(box_orders, x), 'NaN'::DOUBLE) AS correlation
FROM (
    SELECT *, unnest(shifts) AS x, unnest([0, 1, 2, 1, 2]) AS lag_rows,
        unnest(['weekly_subscribers', 'weekly_subscribers', 'weekly_subscribers', 'box_orders', 'box_orders'])
            AS predictor
    FROM shifted
)
GROUP BY ALL
