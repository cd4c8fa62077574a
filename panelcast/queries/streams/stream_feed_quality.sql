SELECT received_on, count(*) AS n_rows, count(DISTINCT line_id) AS n_lines,
    count(DISTINCT line_id) FILTER (week IS NULL) AS n_bad_week,
    count(DISTINCT line_id) FILTER (box_type IS NULL) AS n_no_box_type,
    count(DISTINCT line_id) FILTER (box_orders IS NULL) AS n_bad_orders,
    count(DISTINCT line_id) FILTER (fortnightly_subscribers IS NULL) AS n_no_fortnightly,
    count(DISTINCT line_id) FILTER (received_on - week > 14) AS n_late
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_on FROM {{typed_feed}})
GROUP BY received_on
