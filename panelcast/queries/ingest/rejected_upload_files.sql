SELECT upload_id, uploads.market_id, file_name,
    array_to_string(list_filter(
        ['week', 'box_type', 'box_orders', 'weekly_subscribers', 'fortnightly_subscribers',
            'is_marketing_week', 'holiday_week'],
        lambda name: NOT coalesce(list_contains(cells, name), false)), ',') AS absent_columns
FROM demand_uploads uploads
LEFT JOIN (SELECT * FROM {{upload_cells}} WHERE line_number = 1) USING (upload_id)
WHERE absent_columns <> ''
