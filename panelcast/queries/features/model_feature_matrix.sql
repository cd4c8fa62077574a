SELECT * EXCLUDE (weekofyear), count(*) OVER (PARTITION BY market_id, box_type) AS series_rows
FROM {{demand_features}}
WHERE COLUMNS(*) IS NOT NULL
