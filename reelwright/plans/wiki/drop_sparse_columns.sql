-- uses: wiki_record_fates, unified_cells, alternate_title_keys
WITH films AS (SELECT * FROM wiki_record_fates WHERE fate = 'kept'),
film_fields AS (
    SELECT
        record_pos,
        if(title_key IS NULL, unified_key, 'alt_titles') AS field,
        title_key IS NOT NULL OR shape <> 'null' AS filled
    FROM unified_cells
    JOIN films USING (record_pos)
    LEFT JOIN alternate_title_keys ON title_key = unified_key
    WHERE delivered_on IS NULL AND unified_key <> 'imdb_id'
    UNION ALL
    SELECT record_pos, 'imdb_id', imdb_id IS NOT NULL FROM films
)
SELECT
    field,
    total_rows,
    total_rows - count(DISTINCT record_pos) FILTER (filled) AS null_rows,
    10 * null_rows < 9 * total_rows AS kept
FROM (SELECT *, (SELECT count(*) FROM films) AS total_rows FROM film_fields)
GROUP BY field, total_rows
