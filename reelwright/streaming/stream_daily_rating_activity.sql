SELECT
    movie_id,
    rated_on,
    count(*) AS rating_count,
    avg(rating) AS mean_rating,
    count(*) FILTER (delivered_on - rated_on > 1) AS late_count
FROM (
    SELECT DISTINCT *, DATE '1970-01-01' + (epoch_seconds // 86400)::INTEGER AS rated_on
    FROM rating_feed
    WHERE epoch_seconds BETWEEN 0 AND epoch(TIMESTAMP '9999-12-31 23:59:59')
)
WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY ALL
