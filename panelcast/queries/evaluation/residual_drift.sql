SELECT run_name, market_id,
    count(*) FILTER (split = 'train') AS train_weeks,
    count(*) FILTER (split = 'test') AS test_weeks,
    avg(miss) FILTER (split = 'train') AS train_bias,
    avg(miss) FILTER (split = 'test') AS test_bias,
    (test_bias - train_bias) / nullif(stddev_samp(miss) FILTER (split = 'train'), 0)
        / sqrt(1 / nullif(train_weeks, 0) + 1 / test_weeks) AS drift_score,
    coalesce(abs(drift_score) > 3, false) AS drifted
FROM (SELECT run_name, market_id, week, split, sum(miss) AS miss FROM {{scored_rows}} GROUP BY ALL)
GROUP BY run_name, market_id
