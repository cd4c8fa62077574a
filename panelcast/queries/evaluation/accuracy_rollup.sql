SELECT run_name, grain, member, count(*) AS n_rows, sum(box_orders) AS actual_orders, sqrt(avg(miss ^ 2)) AS rmse,
    avg(abs(miss)) AS mae, avg(miss) AS bias, 100 * mae / nullif(avg(box_orders), 0) AS mape
FROM (
    SELECT *, unnest(['all', 'territory', 'market', 'box_type']) AS grain,
        unnest(['all', coalesce(territory, 'unknown'), market_id::VARCHAR, box_type]) AS member
    FROM {{scored_rows}} LEFT JOIN markets USING (market_id)
)
GROUP BY run_name, grain, member
