-- uses: build_movies, match_sources, clean_catalog, catalog_values
SELECT
    movie_id,
    CASE
        WHEN movie_id IN (SELECT kaggle_id FROM match_sources) THEN 'date_conflict'
        WHEN movie_id IN (SELECT id FROM clean_catalog) THEN 'no_page'
        WHEN movie_id IN (
            SELECT as_integer FROM catalog_values WHERE delivered_on IS NULL AND column_name = 'id'
        ) THEN 'rejected'
        ELSE 'unknown'
    END AS reason,
    count(*) AS rating_rows,
    count(DISTINCT user_id) AS users
FROM film_ratings
ANTI JOIN build_movies ON kaggle_id = movie_id
WHERE movie_id IS NOT NULL
GROUP BY movie_id
