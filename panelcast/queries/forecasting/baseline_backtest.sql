WITH numbered AS (
    SELECT market_id, box_type, box_orders, row_number() OVER weeks AS place,
        lag(box_orders, 52) OVER weeks AS year_ago,
        CASE WHEN count(box_orders) OVER three = 3 THEN avg(box_orders) OVER three END AS rolling
    FROM {{typed_history}}
    WINDOW weeks AS (PARTITION BY market_id, box_type ORDER BY week), three AS (weeks ROWS 2 PRECEDING)
),
cases AS (
    SELECT origin.market_id, origin.box_type, step,
        actual.box_orders - origin.rolling AS rolling_miss,
        actual.box_orders - CASE WHEN actual.place > 52 THEN actual.year_ago ELSE origin.rolling END AS seasonal_miss
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM numbered) origin
    JOIN numbered actual ON actual.market_id = origin.market_id AND actual.box_type = origin.box_type
        AND actual.place = origin.place + step
)
SELECT market_id, box_type, step, count(*) AS n_cases,
    sqrt(avg(rolling_miss ^ 2)) AS rmse_roll, avg(abs(rolling_miss)) AS mae_roll,
    sqrt(avg(seasonal_miss ^ 2)) AS rmse_seasonal, avg(abs(seasonal_miss)) AS mae_seasonal,
    CASE WHEN mae_seasonal < mae_roll - 1e-9 THEN 'seasonal' ELSE 'rolling' END AS best_method
FROM cases
WHERE rolling_miss IS NOT NULL AND seasonal_miss IS NOT NULL
GROUP BY market_id, box_type, step
