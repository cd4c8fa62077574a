WITH scored AS {{scored_rows}},
runs AS (
    SELECT run_name, market_id, lag(run_name) OVER (PARTITION BY market_id ORDER BY run_name) AS previous_run
    FROM (SELECT DISTINCT run_name, market_id FROM scored)
),
earlier AS (SELECT run_name AS previous_run, market_id, week, box_type, miss AS previous_miss FROM scored)
SELECT run_name, market_id, box_type, previous_run, count(*) AS n_weeks, avg(abs(miss)) AS mae,
    avg(abs(previous_miss)) AS mae_previous,
    100 * (mae - mae_previous) / nullif(mae_previous, 0) AS change_pct,
    mae - mae_previous > 1e-9 AS regressed
FROM scored JOIN runs USING (run_name, market_id) JOIN earlier USING (previous_run, market_id, week, box_type)
GROUP BY run_name, market_id, box_type, previous_run
