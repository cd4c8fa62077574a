WITH panel AS {{imputed_demand}},
copies AS (
    SELECT market_id, count(*) - count(DISTINCT (
        nullif(week, ''), nullif(box_type, ''), nullif(box_orders, ''), weekly_subscribers,
        nullif(fortnightly_subscribers, 'NaN'::DOUBLE), is_marketing_week, holiday_week)) AS n_duplicates
    FROM demand_feed
    GROUP BY market_id
),
spans AS (
    SELECT market_id, (count(*) FILTER (is_marketing_week) + count(*) FILTER (holiday_week)) AS n_spans,
        min(week) - 3 AS first_span_start, max(week) + 3 AS last_span_end
    FROM {{panel_weeks}}
    WHERE is_marketing_week OR holiday_week
    GROUP BY market_id
),
plots AS (
    SELECT market_id, count(*) AS n, sum(n_low + n_high)::BIGINT AS outliers FROM {{panel_box_plots}} GROUP BY ALL
),
lines AS {{panel_regression_lines}}
SELECT market_id, n_duplicates, coalesce(n_spans, 0) AS n_spans, coalesce(n, 0) AS n_box_plots,
    coalesce(outliers, 0) AS n_outliers, rows_min, rows_q2, rows_max, is_balanced, first_span_start, last_span_end,
    level.slope AS orders_slope, level.intercept AS orders_intercept,
    swing.slope AS volatility_slope, swing.intercept AS volatility_intercept
FROM copies
LEFT JOIN spans USING (market_id)
LEFT JOIN plots USING (market_id)
LEFT JOIN {{panel_coverage}} USING (market_id)
LEFT JOIN (FROM lines WHERE relation = 'orders_on_weekly') level USING (market_id)
LEFT JOIN (FROM lines WHERE relation = 'volatility_on_fortnightly') swing USING (market_id)
