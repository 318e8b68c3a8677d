-- uses: build_movies
SELECT
    unnest([1, 2]) AS attempt,
    'movies' AS table_name,
    unnest(['created', 'refused']) AS outcome,
    count(*) AS stored_rows
FROM build_movies
UNION ALL
SELECT unnest([1, 2]), 'ratings', unnest(['appended', 'skipped']), count(*) FROM film_ratings
