WITH weeks AS (
    SELECT market_id, week, count(*) AS n_rows, count(listed.box_type) AS n_listed
    FROM {{current_demand}} LEFT JOIN (SELECT DISTINCT * FROM listed_boxes) listed USING (market_id, box_type)
    GROUP BY ALL
),
expected AS (SELECT market_id, count(DISTINCT box_type) AS n FROM listed_boxes GROUP BY ALL)
SELECT market_id, week, n_rows, coalesce(n, 0) AS expected_rows,
    coalesce(n, 0) - n_listed AS n_absent,
    n_rows - n_listed AS n_unlisted,
    n_rows = coalesce(n, 0) AS week_ok,
    bool_and(n_rows = coalesce(n, 0)) OVER (PARTITION BY market_id) AS market_ok
FROM weeks LEFT JOIN expected USING (market_id)
