SELECT run_name, market_id, week, box_type, box_orders, predicted_box_orders, applied_event, uplift,
    adjusted_prediction, abs(adjusted_miss) AS adjusted_abs_error, adjusted_miss ^ 2 AS adjusted_squared_error
FROM {{adjusted_rows}}
