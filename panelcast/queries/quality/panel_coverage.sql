-- The weeks of each market of a relation named panel.
WITH weeks AS (SELECT market_id, week, count(*) AS n FROM panel GROUP BY ALL),
box_types AS (SELECT market_id, count(DISTINCT box_type) AS n_box_types FROM panel GROUP BY ALL)
SELECT market_id, count(*) AS n_weeks, n_box_types, min(week) AS first_week, max(week) AS last_week,
    avg(n) AS rows_mean, stddev_samp(n) AS rows_std, min(n) AS rows_min, quantile_cont(n, 0.25) AS rows_q1,
    quantile_cont(n, 0.5) AS rows_q2, quantile_cont(n, 0.75) AS rows_q3, max(n) AS rows_max,
    min(n) = n_box_types AS is_balanced
FROM weeks JOIN box_types USING (market_id)
GROUP BY market_id, n_box_types
