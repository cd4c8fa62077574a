SELECT market_id, week, box_type, box_orders,
    coalesce(sum(box_orders) OVER (PARTITION BY market_id, week), 0) AS total_orders,
    box_orders / nullif(total_orders, 0) AS box_share,
    CASE WHEN dense_rank() OVER (PARTITION BY market_id ORDER BY week DESC) <= 4
        THEN 'test' ELSE 'train' END AS split,
    CASE WHEN row_number() OVER (PARTITION BY market_id, box_type ORDER BY week DESC) <= 4
        THEN 'test' ELSE 'train' END AS series_split
FROM {{typed_history}}
