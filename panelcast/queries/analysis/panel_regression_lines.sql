-- Both lines of each market of a relation named panel.
SELECT market_id, relation, count(x + y) AS n_pairs,
    nullif(regr_slope(y, x), 'NaN'::DOUBLE) AS slope,
    nullif(regr_intercept(y, x), 'NaN'::DOUBLE) AS intercept,
    nullif(corr(y, x), 'NaN'::DOUBLE) AS correlation
FROM (
    SELECT market_id, unnest(['orders_on_weekly', 'volatility_on_fortnightly']) AS relation,
        unnest([weekly_mean, fortnightly_mean]) AS x, unnest([total_orders, orders_std_3w]) AS y
    FROM {{panel_weeks}}
)
GROUP BY ALL
