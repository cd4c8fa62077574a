WITH trended AS (
    SELECT market_id, week, ((row_number() OVER weeks - 1) % 4)::INTEGER AS phase, weekly_mean AS observed,
        (lag(weekly_mean, 2) OVER weeks + lead(weekly_mean, 2) OVER weeks) / 8
            + (lag(weekly_mean) OVER weeks + weekly_mean + lead(weekly_mean) OVER weeks) / 4 AS trend
    FROM {{history_weeks}}
    WINDOW market AS (PARTITION BY market_id), weeks AS (market ORDER BY week)
    QUALIFY count(*) OVER market >= 8 AND count(weekly_mean) OVER market = count(*) OVER market
),
phases AS (
    SELECT market_id, phase,
        avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY market_id) AS seasonal
    FROM trended
    GROUP BY market_id, phase
)
SELECT market_id, week, phase, observed, trend, seasonal, observed - trend - seasonal AS residual
FROM trended JOIN phases USING (market_id, phase)
