WITH adjusted AS {{adjusted_rows}},
starts AS (SELECT run_name, market_id, min(week) AS holdout_start FROM adjusted WHERE split = 'test' GROUP BY ALL)
SELECT run_name, market_id, week, box_type,
    unnest(['actual', 'forecast', 'adjusted', 'baseline']) AS curve,
    unnest([box_orders, predicted_box_orders, adjusted_prediction, rolling_baseline]) AS amount,
    holdout_start
FROM adjusted JOIN starts USING (run_name, market_id)
