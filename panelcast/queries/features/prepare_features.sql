WITH panel AS (
    SELECT * FROM {{imputed_demand}}
    WHERE market_id IN (SELECT market_id FROM {{validate_weekly_structure}} WHERE market_ok)
)
SELECT * FROM {{panel_features}}
