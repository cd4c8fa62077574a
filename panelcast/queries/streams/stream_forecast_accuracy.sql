SELECT run_name, market_id, count(*) AS n_rows,
    sqrt(avg((issued_share * issued_total - box_orders) ^ 2)) AS rmse,
    avg(abs(issued_share * issued_total - box_orders)) AS mae,
    avg(box_orders) AS mean_actual,
    100 * mae / nullif(mean_actual, 0) AS mape
FROM (SELECT DISTINCT * FROM share_forecasts)
JOIN total_forecasts USING (run_name, market_id, week)
JOIN {{current_demand}} USING (market_id, week, box_type)
WHERE NOT isnan(issued_share * issued_total - box_orders)
GROUP BY run_name, market_id
