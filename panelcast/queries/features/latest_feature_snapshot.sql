SELECT '001' AS run_name, * FROM {{prepare_features}}
UNION ALL
SELECT '002', * FROM {{demand_features}}
