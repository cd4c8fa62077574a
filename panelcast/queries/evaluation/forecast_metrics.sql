SELECT run_name, market_id, box_type, split, count(*) AS n_rows, sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae,
    sqrt(avg((box_orders - rolling_baseline) ^ 2)) AS rmse_baseline,
    avg(abs(box_orders - rolling_baseline)) AS mae_baseline,
    avg(box_orders) AS mean_actual, 100 * mae / nullif(mean_actual, 0) AS mape
FROM {{scored_rows}}
GROUP BY run_name, market_id, box_type, split
