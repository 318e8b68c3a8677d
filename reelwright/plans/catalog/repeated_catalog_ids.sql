SELECT
    imdb_id,
    sum(copies)::BIGINT AS catalog_rows,
    min(first_pos) AS first_pos,
    count(DISTINCT id) AS distinct_ids,
    count(*) AS versions
FROM (
    SELECT * EXCLUDE (row_pos), count(*) AS copies, min(row_pos) AS first_pos
    FROM film_catalog
    WHERE adult = 'False' AND imdb_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY imdb_id
HAVING sum(copies) > 1
