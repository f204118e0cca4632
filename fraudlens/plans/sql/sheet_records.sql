-- The sheet's records without header lines, with the number in their id.
WITH split AS (
    SELECT line_id,
           list_transform(
               regexp_extract_all(',' || csv_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda cell: nullif(
                   CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, ''
               )
           ) AS cells
    FROM watchlist_sheet
)
SELECT line_id, cells[1] AS watchlist_id, cells[2] AS entity_id, cells[3] AS watch_type,
       cells[4] AS effective_from, cells[5] AS action, cells[6] AS status,
       cells[7] AS risk_level, cells[8] AS reason_code, cells[9] AS reason_description,
       cells[10] AS reported_by, cells[11] AS reported_source, cells[12] AS city,
       cells[13] AS country,
       try_cast(regexp_extract(cells[1], '^ *[Ww][Ll](\d+) *$', 1) AS HUGEINT) AS number
FROM split
WHERE cells[1] IS DISTINCT FROM 'watchlist_id'
