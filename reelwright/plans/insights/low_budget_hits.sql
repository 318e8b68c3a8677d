-- uses: build_movies
SELECT
    imdb_id, kaggle_id, title, budget, revenue, rating_count, high_ratings, mean_rating,
    CASE WHEN revenue > 0 THEN revenue / budget END AS return_multiple
FROM build_movies
JOIN (
    SELECT
        movie_id,
        count(rating) AS rating_count,
        count(*) FILTER (rating >= 4) AS high_ratings,
        avg(rating) AS mean_rating
    FROM film_ratings
    WHERE user_id IS NOT NULL
    GROUP BY movie_id
) ON movie_id = kaggle_id
WHERE budget > 0 AND budget <= 1e7 AND rating_count >= 20 AND 5 * high_ratings >= 2 * rating_count
