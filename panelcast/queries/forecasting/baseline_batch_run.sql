WITH prepared AS {{prepare_features}}, panel AS (FROM prepared)
SELECT market_id, box_type, step, week,
    unnest(['actual', 'rolling', 'seasonal']) AS curve,
    unnest([actual, rolling_forecast, seasonal_naive]) AS amount,
    unnest([NULL, rmse_roll, rmse_seasonal]) AS rmse,
    unnest([NULL, mae_roll, mae_seasonal]) AS mae
FROM {{panel_baselines}}
