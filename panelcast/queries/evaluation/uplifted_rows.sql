-- A relation named scored, adjusted by uplifts learned from a relation named lessons.
WITH uplifts AS (
    SELECT run_name, market_id, box_type,
        CASE WHEN count(*) FILTER (is_marketing_week) >= 2 AND count(*) FILTER (NOT is_marketing_week) >= 5
            THEN avg(box_orders) FILTER (is_marketing_week)
                / nullif(avg(box_orders) FILTER (NOT is_marketing_week), 0) - 1 END AS marketing,
        CASE WHEN count(*) FILTER (holiday_week) >= 2 AND count(*) FILTER (NOT holiday_week) >= 5
            THEN avg(box_orders) FILTER (holiday_week)
                / nullif(avg(box_orders) FILTER (NOT holiday_week), 0) - 1 END AS holiday
    FROM lessons
    GROUP BY ALL
)
SELECT scored.*,
    CASE WHEN holiday_week AND holiday IS NOT NULL THEN 'holiday'
        WHEN is_marketing_week AND marketing IS NOT NULL THEN 'marketing' END AS applied_event,
    CASE applied_event WHEN 'holiday' THEN holiday WHEN 'marketing' THEN marketing END AS uplift,
    coalesce(predicted_box_orders * (1 + uplift), predicted_box_orders) AS adjusted_prediction,
    adjusted_prediction - box_orders AS adjusted_miss
FROM scored LEFT JOIN uplifts USING (run_name, market_id, box_type)
