-- The non-empty lines of every uploaded file, numbered from 1, each as a list of unquoted cells.
WITH files AS (
    SELECT upload_id, market_id,
        list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
            lambda line: line <> '') AS lines
    FROM demand_uploads
)
SELECT upload_id, market_id, line_number,
    list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END) AS cells
FROM (SELECT upload_id, market_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM files)
