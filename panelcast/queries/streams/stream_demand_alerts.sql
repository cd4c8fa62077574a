WITH norms AS (
    SELECT market_id, box_type, avg(box_orders) AS usual_mean, stddev_samp(box_orders) AS usual_std
    FROM {{typed_history}}
    GROUP BY market_id, box_type
    HAVING count(box_orders) >= 5 AND count(DISTINCT box_orders) > 1
)
SELECT DISTINCT line_id, market_id, week, box_type, box_orders, usual_mean, usual_std,
    (box_orders - usual_mean) / usual_std AS z_score
FROM {{typed_feed}} JOIN norms USING (market_id, box_type)
WHERE week IS NOT NULL AND round(abs(z_score), 9) > 3
