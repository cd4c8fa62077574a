WITH quotas AS (
    SELECT run_name, market_id, week, box_type, greatest(round(issued_total), 0)::BIGINT AS total_boxes,
        issued_share / sum(issued_share) OVER (PARTITION BY run_name, market_id, week) AS normalized_share,
        total_boxes * normalized_share AS quota
    FROM (SELECT DISTINCT * FROM share_forecasts WHERE issued_share > 0 AND NOT isnan(issued_share))
    JOIN total_forecasts USING (run_name, market_id, week)
    WHERE NOT isnan(issued_total)
)
SELECT * EXCLUDE (quota),
    floor(quota)::BIGINT + (
        row_number() OVER (same_week ORDER BY round(quota - floor(quota), 9) DESC, box_type)
            <= total_boxes - sum(floor(quota)) OVER same_week
    )::BIGINT AS boxes
FROM quotas
WINDOW same_week AS (PARTITION BY run_name, market_id, week)
