-- uses: source_rows
SELECT
    source_name,
    file_end,
    (row_number() OVER (PARTITION BY source_name, file_end ORDER BY file_pos))::INTEGER AS row_no,
    file_pos,
    film_ref
FROM (
    SELECT *, 'head' AS file_end FROM source_rows WHERE row_index < 5
    UNION ALL
    SELECT *, 'tail' FROM source_rows WHERE rows_after < 5
)
