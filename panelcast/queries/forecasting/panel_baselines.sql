-- Both baseline forecasts and their errors, for a relation named panel.
WITH numbered AS (
    SELECT market_id, week, box_type, box_orders,
        count(*) OVER (PARTITION BY market_id, box_type) AS n,
        row_number() OVER weeks - greatest(n - 4, 0) AS step,
        lag(box_orders, 52) OVER weeks AS year_ago
    FROM panel
    WINDOW weeks AS (PARTITION BY market_id, box_type ORDER BY week)
),
averages AS (
    SELECT market_id, box_type, avg(box_orders) AS rolling_forecast
    FROM numbered
    WHERE step BETWEEN -2 AND 0
    GROUP BY ALL
    HAVING count(box_orders) = 3
),
forecasts AS (
    SELECT market_id, week, box_type, step::INTEGER AS step, box_orders AS actual, rolling_forecast,
        CASE WHEN n >= 56 THEN year_ago ELSE rolling_forecast END AS seasonal_naive
    FROM numbered LEFT JOIN averages USING (market_id, box_type)
    WHERE step >= 1
)
SELECT *,
    sqrt(avg((actual - rolling_forecast) ^ 2) OVER series) AS rmse_roll,
    avg(abs(actual - rolling_forecast)) OVER series AS mae_roll,
    sqrt(avg((actual - seasonal_naive) ^ 2) OVER series) AS rmse_seasonal,
    avg(abs(actual - seasonal_naive)) OVER series AS mae_seasonal
FROM forecasts
WINDOW series AS (PARTITION BY market_id, box_type)
