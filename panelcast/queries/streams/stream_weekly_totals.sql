SELECT market_id, week, count(*) AS n_box_types, coalesce(sum(box_orders), 0) AS total_orders,
    avg(weekly_subscribers) AS weekly_mean
FROM {{current_demand}}
GROUP BY ALL
