WITH shifted AS (
    SELECT market_id, total_orders, predictor, [x, lag(x, 1) OVER weeks, lag(x, 2) OVER weeks] AS shifts
    FROM (
        SELECT *, unnest(['weekly_subscribers', 'fortnightly_subscribers']) AS predictor,
            unnest([weekly_mean, fortnightly_mean]) AS x
        FROM {{history_weeks}}
    )
    WINDOW weeks AS (PARTITION BY market_id, predictor ORDER BY week)
)
SELECT market_id, predictor, lag_rows, count(x) AS n_pairs,
    nullif(corr(total_orders, x), 'NaN'::DOUBLE) AS correlation
FROM (SELECT *, unnest([0, 1, 2]) AS lag_rows, unnest(shifts) AS x FROM shifted)
GROUP BY ALL
