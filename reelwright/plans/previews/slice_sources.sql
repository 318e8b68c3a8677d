-- uses: source_rows
SELECT source_name, row_index, file_pos, film_ref
FROM source_rows
WHERE row_index >= 3595 AND row_index < 3600
