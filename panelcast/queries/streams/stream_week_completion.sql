WITH arrivals AS (
    SELECT market_id, week, box_type, make_timestamp(epoch_us(min(received_at)))::DATE AS first_seen
    FROM {{typed_feed}}
    WHERE week IS NOT NULL AND box_type IS NOT NULL
    GROUP BY ALL
),
expected AS (SELECT market_id, count(DISTINCT box_type) AS n FROM listed_boxes GROUP BY ALL)
SELECT market_id, week, coalesce(n, 0) AS n_expected, count(listed.box_type) AS n_seen,
    n_expected > 0 AND n_seen = n_expected AS is_complete,
    CASE WHEN is_complete THEN max(first_seen) FILTER (listed.box_type IS NOT NULL) END AS completed_on,
    (completed_on - week)::INTEGER AS days_to_complete
FROM arrivals
LEFT JOIN (SELECT DISTINCT * FROM listed_boxes) listed USING (market_id, box_type)
LEFT JOIN expected USING (market_id)
GROUP BY market_id, week, n
