SELECT line_id, market_id, sent_week AS week, sent_box_type AS box_type, sent_orders AS box_orders,
    typed.box_orders AS parsed_orders
FROM {{typed_feed}} typed
WHERE NOT coalesce(regexp_full_match(sent_orders, '[0-9]+'), false)
