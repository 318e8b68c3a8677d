-- uses: clean_wiki_films, clean_catalog
SELECT
    imdb_id,
    CASE
        WHEN count(row_pos) = 0 THEN 'wiki_only'
        WHEN record_pos IS NULL THEN 'catalog_only'
        ELSE 'both'
    END AS found_in,
    record_pos,
    count(row_pos) AS catalog_rows
FROM clean_wiki_films
FULL JOIN clean_catalog USING (imdb_id)
WHERE imdb_id IS NOT NULL
GROUP BY imdb_id, record_pos
