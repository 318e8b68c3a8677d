-- uses: page_cells
SELECT
    field,
    row_number() OVER (ORDER BY field) AS sort_no,
    count(*) AS records,
    count(*) FILTER (shape = 'string') AS string_cells,
    count(*) FILTER (shape = 'list') AS list_cells,
    count(*) FILTER (shape = 'null') AS null_cells,
    count(*) FILTER (shape = 'other') AS other_cells,
    min(record_pos) AS first_pos
FROM page_cells
WHERE delivered_on IS NULL
GROUP BY field
