-- The rows of all three sources, numbered from both ends.
-- uses: page_facts
SELECT
    *,
    row_number() OVER (PARTITION BY source_name ORDER BY file_pos) - 1 AS row_index,
    row_number() OVER (PARTITION BY source_name ORDER BY file_pos DESC) - 1 AS rows_after
FROM (
    SELECT 'wiki' AS source_name, record_pos AS file_pos, url AS film_ref
    FROM page_facts
    WHERE delivered_on IS NULL
    UNION ALL SELECT 'catalog', row_pos, id FROM film_catalog
    UNION ALL SELECT 'ratings', line_pos, movie_id::VARCHAR FROM film_ratings
)
