WITH means AS (
    SELECT market_id, week, max(week) OVER (PARTITION BY market_id) AS last_week,
        weekly_mean AS weekly_subscribers, fortnightly_mean AS fortnightly_subscribers
    FROM {{history_weeks}}
),
lagged AS (
    SELECT *, lag(y, 1) OVER weeks AS a, lag(y, 2) OVER weeks AS b
    FROM (UNPIVOT means ON weekly_subscribers, fortnightly_subscribers INTO NAME column_name VALUE y)
    WINDOW weeks AS (PARTITION BY market_id, column_name ORDER BY week)
),
moments AS (
    SELECT market_id, column_name, avg(y) AS mean_y, avg(a) AS mean_a, avg(b) AS mean_b, var_pop(a) AS aa,
        var_pop(b) AS bb, covar_pop(a, b) AS ab, covar_pop(a, y) AS ay, covar_pop(b, y) AS yb
    FROM lagged
    WHERE b IS NOT NULL
    GROUP BY market_id, column_name
    HAVING count(*) >= 8 AND aa * bb - ab * ab > 1e-12 * aa * bb
),
fits AS (
    SELECT market_id, column_name,
        (bb * ay - ab * yb) / (aa * bb - ab * ab) AS p,
        (aa * yb - ab * ay) / (aa * bb - ab * ab) AS q,
        mean_y - p * mean_a - q * mean_b AS c
    FROM moments
),
paths AS (
    SELECT market_id, column_name, last_week, c IS NOT NULL AS fitted,
        coalesce(c + p * y + q * a, y) AS y1, coalesce(c + p * y1 + q * y, y) AS y2,
        coalesce(c + p * y2 + q * y1, y) AS y3, coalesce(c + p * y3 + q * y2, y) AS y4
    FROM lagged LEFT JOIN fits USING (market_id, column_name)
    QUALIFY week = max(week) OVER (PARTITION BY market_id, column_name)
)
SELECT market_id, column_name, step, last_week + 7 * step AS week, fitted, [y1, y2, y3, y4][step] AS projected
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM paths)
