SELECT run_name, market_id, box_type, 'test_adjusted' AS split, count(*) AS n_rows,
    sqrt(avg(miss ^ 2)) AS rmse_model, avg(abs(miss)) AS mae_model,
    sqrt(avg((box_orders - rolling_baseline) ^ 2)) AS rmse_baseline,
    avg(abs(box_orders - rolling_baseline)) AS mae_baseline,
    sqrt(avg(adjusted_miss ^ 2)) AS rmse_adjusted, avg(abs(adjusted_miss)) AS mae_adjusted,
    avg(box_orders) AS mean_actual,
    100 * mae_model / nullif(mean_actual, 0) AS mape_model,
    100 * mae_adjusted / nullif(mean_actual, 0) AS mape_adjusted
FROM {{adjusted_rows}} adjusted
WHERE adjusted.split = 'test'
GROUP BY run_name, market_id, box_type
