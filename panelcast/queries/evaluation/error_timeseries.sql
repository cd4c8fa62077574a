SELECT run_name, week, box_type, count(*) AS n_markets, avg(abs(miss)) AS raw_error,
    avg(abs(adjusted_miss)) AS adjusted_error
FROM {{adjusted_rows}}
GROUP BY ALL
