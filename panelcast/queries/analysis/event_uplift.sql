SELECT market_id, box_type, event_type,
    count(*) FILTER (NOT in_event) AS n_base,
    count(*) FILTER (in_event) AS n_event,
    avg(box_orders) FILTER (in_event) / nullif(avg(box_orders) FILTER (NOT in_event), 0) - 1 AS uplift
FROM {{history_by_event}} SEMI JOIN listed_boxes USING (market_id, box_type)
GROUP BY market_id, box_type, event_type
HAVING n_base >= 5 AND n_event >= 2
