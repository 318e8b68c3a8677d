SELECT
    movie_id,
    rating,
    count(*) AS total,
    count(event_no) AS added,
    max(delivered_on) AS updated_on
FROM (SELECT * FROM film_ratings UNION ALL BY NAME SELECT DISTINCT * FROM rating_feed)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY movie_id, rating
