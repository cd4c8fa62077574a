WITH spaced AS (
    SELECT *, week - lag(week) OVER (PARTITION BY market_id, box_type ORDER BY week) AS days FROM {{typed_history}}
),
trended AS (
    SELECT market_id, week, box_type, ((row_number() OVER weeks - 1) % 52)::INTEGER AS phase, box_orders,
        (lag(box_orders, 26) OVER weeks + lead(box_orders, 26) OVER weeks) / 104
            + sum(box_orders) OVER (weeks ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING) / 52 AS trend
    FROM spaced
    WINDOW series AS (PARTITION BY market_id, box_type), weeks AS (PARTITION BY market_id, box_type ORDER BY week)
    QUALIFY count(*) OVER series >= 104 AND count(*) FILTER (box_orders IS NULL OR days <> 7) OVER series = 0
),
phases AS (
    SELECT market_id, box_type, phase,
        avg(box_orders - trend) - avg(avg(box_orders - trend)) OVER (PARTITION BY market_id, box_type) AS seasonal
    FROM trended
    GROUP BY market_id, box_type, phase
)
SELECT market_id, week, box_type, phase, box_orders, trend, seasonal, box_orders - trend - seasonal AS residual
FROM trended JOIN phases USING (market_id, box_type, phase)
