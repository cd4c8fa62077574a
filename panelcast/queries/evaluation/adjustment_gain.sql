WITH scored AS {{scored_rows}},
lessons AS (SELECT * FROM scored WHERE split = 'train'),
tested AS (
    SELECT *, sqrt(avg(miss ^ 2) OVER series) - sqrt(avg(adjusted_miss ^ 2) OVER series) AS gain
    FROM {{uplifted_rows}}
    WHERE split = 'test'
    WINDOW series AS (PARTITION BY run_name, market_id, box_type)
)
SELECT run_name, market_id, count(DISTINCT box_type) AS n_series,
    count(DISTINCT box_type) FILTER (gain > 1e-9) AS n_improved,
    count(DISTINCT box_type) FILTER (gain < -1e-9) AS n_worsened,
    avg(abs(miss)) AS mae_model, avg(abs(adjusted_miss)) AS mae_adjusted
FROM tested
GROUP BY ALL
