WITH pairs AS (
    SELECT market_id, box_type, week, lead(week) OVER (PARTITION BY market_id, box_type ORDER BY week) AS next_week
    FROM demand_history
)
SELECT market_id, box_type, week + 7 AS gap_start, next_week - 7 AS gap_end,
    ((next_week - week) // 7 - 1)::INTEGER AS n_missing,
    NOT EXISTS (
        SELECT 1 FROM demand_history other
        WHERE other.market_id = pairs.market_id AND other.week BETWEEN pairs.week + 7 AND pairs.next_week - 7
    ) AS market_wide
FROM pairs
WHERE next_week - week >= 14
