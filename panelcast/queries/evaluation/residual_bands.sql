WITH adjusted AS {{adjusted_rows}},
residuals AS (
    SELECT run_name, market_id, box_type, count(*) AS n,
        CASE WHEN count(*) >= 5 THEN quantile_cont(-adjusted_miss, [0.1, 0.9]) END AS offsets
    FROM adjusted
    WHERE split = 'train'
    GROUP BY ALL
)
SELECT run_name, market_id, week, box_type, box_orders, adjusted_prediction, coalesce(n, 0) AS n_residuals,
    adjusted_prediction + offsets[1] AS band_low, adjusted_prediction + offsets[2] AS band_high,
    box_orders BETWEEN band_low - 1e-9 AND band_high + 1e-9 AS covered
FROM adjusted LEFT JOIN residuals USING (run_name, market_id, box_type)
WHERE split = 'test'
