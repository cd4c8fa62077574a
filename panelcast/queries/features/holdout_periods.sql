SELECT market_id, week
FROM (SELECT DISTINCT market_id, week FROM demand_history)
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY week DESC) <= 4
