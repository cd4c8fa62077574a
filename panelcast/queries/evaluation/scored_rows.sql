-- The distinct forecasts of listed series whose actual orders are known, with split and baseline.
WITH shares AS (
    SELECT DISTINCT run_name, market_id, week, box_type, issued_share FROM share_forecasts WHERE NOT isnan(issued_share)
),
totals AS (SELECT * FROM total_forecasts WHERE NOT isnan(issued_total))
SELECT run_name, market_id, week, box_type, box_orders, is_marketing_week, holiday_week, issued_total, issued_share,
    issued_share * issued_total AS predicted_box_orders,
    issued_share * issued_total - box_orders AS miss,
    CASE WHEN dense_rank() OVER (PARTITION BY run_name, market_id ORDER BY week DESC) <= 4
        THEN 'test' ELSE 'train' END AS split,
    CASE WHEN count(*) OVER earlier = 3 THEN avg(box_orders) OVER earlier END AS rolling_baseline
FROM shares
JOIN totals USING (run_name, market_id, week)
JOIN {{typed_history}} USING (market_id, week, box_type)
SEMI JOIN listed_boxes USING (market_id, box_type)
WHERE box_orders IS NOT NULL
WINDOW earlier AS (PARTITION BY run_name, market_id, box_type ORDER BY week ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
