SELECT run_name, market_id, week, box_type,
    CASE WHEN count(*) OVER three = 3 THEN sqrt(avg(miss ^ 2) OVER three) END AS rolling_rmse,
    CASE WHEN count(*) OVER three = 3 THEN avg(abs(miss)) OVER three END AS rolling_mae,
    CASE WHEN count(*) OVER three = 3 THEN avg(miss) OVER three END AS rolling_bias,
    100 * rolling_mae / nullif(avg(box_orders) OVER three, 0) AS rolling_mape,
    coalesce(rolling_mape > 25, false) AS alert
FROM {{scored_rows}}
WINDOW three AS (PARTITION BY run_name, market_id, box_type ORDER BY week ROWS 2 PRECEDING)
