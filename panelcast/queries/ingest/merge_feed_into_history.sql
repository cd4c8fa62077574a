WITH history AS {{typed_history}}, feed AS {{current_demand}}
SELECT history.*, NULL::BIGINT AS line_id, 'kept' AS origin
FROM history ANTI JOIN feed USING (market_id, week, box_type)
UNION ALL BY NAME
SELECT feed.* EXCLUDE (n_versions), CASE WHEN history.week IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM feed LEFT JOIN history USING (market_id, week, box_type)
