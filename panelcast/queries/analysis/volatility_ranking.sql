SELECT *,
    row_number() OVER (PARTITION BY market_id ORDER BY round(coeff_var, 9) DESC NULLS LAST, box_type)::INTEGER
        AS volatility_rank
FROM (
    SELECT market_id, box_type, count(box_orders) AS n_values, avg(box_orders) AS mean_orders,
        median(box_orders) AS median_orders, stddev_samp(box_orders) AS std_orders,
        min(box_orders) AS min_orders, max(box_orders) AS max_orders, max_orders - min_orders AS range_orders,
        std_orders / nullif(mean_orders, 0) AS coeff_var
    FROM {{typed_history}}
    GROUP BY market_id, box_type
)
