SELECT run_name, scored.market_id, week, scored.box_type, box_orders, predicted_box_orders, override_id,
    if(isnan(entry.uplift), NULL, entry.uplift) AS uplift,
    predicted_box_orders * (1 + coalesce(if(isnan(entry.uplift), NULL, entry.uplift), 0)) AS adjusted_prediction
FROM {{scored_rows}} scored
LEFT JOIN uplift_overrides entry ON entry.market_id = scored.market_id AND entry.box_type = scored.box_type
    AND (event_type = 'marketing' AND is_marketing_week OR event_type = 'holiday' AND holiday_week)
QUALIFY row_number() OVER (
    PARTITION BY run_name, scored.market_id, week, scored.box_type ORDER BY override_id DESC) = 1
