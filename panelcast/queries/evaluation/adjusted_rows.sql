-- The scored rows, adjusted by uplifts learned from all of them.
WITH scored AS {{scored_rows}}, lessons AS (SELECT * FROM scored)
SELECT * FROM {{uplifted_rows}}
