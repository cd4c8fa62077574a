SELECT run_name, market_id, count(*) AS n_rows, avg(abs(miss)) AS mae_combined,
    avg(abs(issued_total * (box_orders / total_orders) - box_orders)) AS mae_total_stage,
    avg(abs(issued_share * total_orders - box_orders)) AS mae_share_stage
FROM {{scored_rows}} JOIN (SELECT market_id, week, total_orders FROM {{history_weeks}}) USING (market_id, week)
WHERE total_orders <> 0
GROUP BY ALL
