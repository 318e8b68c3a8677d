-- uses: build_movies
SELECT
    kaggle_id,
    title,
    count(*) AS rating_count,
    avg(rating) AS mean_rating,
    count(*) FILTER (rating >= 4) AS high_ratings
FROM (SELECT DISTINCT * FROM rating_feed)
JOIN (SELECT kaggle_id, min(title) AS title FROM build_movies GROUP BY ALL) ON kaggle_id = movie_id
WHERE user_id IS NOT NULL AND rating IS NOT NULL
GROUP BY ALL
