WITH lines AS {{upload_cells}},
named AS (
    SELECT upload_id, line.market_id, line.line_number, unnest(header.cells) AS name, unnest(line.cells) AS cell
    FROM lines line JOIN lines header USING (upload_id)
    WHERE header.line_number = 1 AND line.line_number > 1
        AND upload_id NOT IN (SELECT upload_id FROM {{rejected_upload_files}})
),
readings AS (
    SELECT *,
        CASE WHEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cell >= '0001'
            THEN try_cast(cell AS DATE) END AS as_date,
        CASE WHEN cell = '1O0' AND name = 'box_orders' THEN 100
            WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(trim(cell) AS DOUBLE))
            THEN try_cast(trim(cell) AS DOUBLE) END AS as_number,
        CASE WHEN lower(cell) IN ('true', '1') THEN true WHEN lower(cell) IN ('false', '0') THEN false END AS as_flag
    FROM named
)
SELECT upload_id, market_id,
    max(as_date) FILTER (name = 'week') AS week,
    max(nullif(cell, '')) FILTER (name = 'box_type') AS box_type,
    max(as_number) FILTER (name = 'box_orders') AS box_orders,
    max(as_number) FILTER (name = 'weekly_subscribers') AS weekly_subscribers,
    max(as_number) FILTER (name = 'fortnightly_subscribers') AS fortnightly_subscribers,
    max(as_flag) FILTER (name = 'is_marketing_week') AS is_marketing_week,
    max(as_flag) FILTER (name = 'holiday_week') AS holiday_week
FROM readings
GROUP BY upload_id, market_id, line_number
