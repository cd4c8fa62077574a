-- Every history row once per event type, with the value of that event's flag.
SELECT market_id, week, box_type, box_orders,
    unnest(['marketing', 'holiday']) AS event_type, unnest([is_marketing_week, holiday_week]) AS in_event
FROM {{typed_history}}
