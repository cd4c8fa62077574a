SELECT run_name, market_id, week, box_type, split, box_orders, issued_total, issued_share, predicted_box_orders,
    rolling_baseline, abs(miss) AS abs_error, miss ^ 2 AS squared_error,
    abs(box_orders - rolling_baseline) AS baseline_abs_error,
    (box_orders - rolling_baseline) ^ 2 AS baseline_squared_error
FROM {{scored_rows}}
