-- uses: build_movies, delivered_films, delivered_catalog_rows
SELECT
    unnest([1, 2]) AS run_no,
    'movies' AS table_name,
    count(*) AS stored_rows,
    count(DISTINCT kaggle_id) AS film_ids
FROM build_movies
UNION ALL
SELECT unnest([1, 2]), 'ratings', count(*), count(DISTINCT movie_id) FROM film_ratings
UNION ALL
SELECT 3, 'movies', count(*), count(DISTINCT id)
FROM (
    SELECT * FROM delivered_films
    WHERE delivered_on IS NOT NULL
    QUALIFY record_pos = min(record_pos) OVER (PARTITION BY imdb_id)
) AS w
JOIN delivered_catalog_rows AS c USING (imdb_id)
WHERE c.delivered_on IS NOT NULL
    AND (w.release_date > DATE '1996-01-01' AND c.release_date < DATE '1965-01-01') IS NOT TRUE
UNION ALL
SELECT 3, 'ratings', count(*), count(DISTINCT movie_id) FROM rating_feed
