WITH RECURSIVE counts AS (
    SELECT market_id, box_type, box_orders,
        row_number() OVER (PARTITION BY market_id, box_type ORDER BY week) AS place,
        count(*) OVER (PARTITION BY market_id, box_type) - 4 AS n_train
    FROM {{typed_history}}
    WHERE box_orders IS NOT NULL
),
levels AS (
    SELECT market_id, box_type, n_train, unnest(range(1, 10)) / 10 AS alpha, place, box_orders AS smoothed,
        0::DOUBLE AS squares
    FROM counts
    WHERE place = 1 AND n_train >= 3
    UNION ALL
    SELECT market_id, box_type, n_train, alpha, counts.place, smoothed + alpha * (box_orders - smoothed),
        squares + (box_orders - smoothed) ^ 2
    FROM levels JOIN counts USING (market_id, box_type, n_train)
    WHERE counts.place = levels.place + 1 AND counts.place <= n_train
),
good_enough AS (
    SELECT market_id, box_type, n_train, alpha, sqrt(squares / (n_train - 1)) AS train_rmse, smoothed AS forecast
    FROM levels
    WHERE place = n_train
    QUALIFY train_rmse <= min(train_rmse) OVER (PARTITION BY market_id, box_type) + 1e-9
),
best AS (SELECT * FROM good_enough QUALIFY alpha = min(alpha) OVER (PARTITION BY market_id, box_type))
SELECT best.*, sqrt(avg((box_orders - forecast) ^ 2)) AS rmse, avg(abs(box_orders - forecast)) AS mae
FROM best JOIN counts USING (market_id, box_type, n_train)
WHERE place > n_train
GROUP BY ALL
