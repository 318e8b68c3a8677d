SELECT
    delivered_on,
    count(*) AS stored_rows,
    count(DISTINCT user_id) AS users,
    count(DISTINCT movie_id) AS films,
    min(epoch_seconds) AS first_seconds,
    max(epoch_seconds) AS last_seconds
FROM (SELECT * FROM film_ratings UNION ALL BY NAME SELECT * FROM rating_feed)
GROUP BY delivered_on
