SELECT
    line_pos,
    user_id,
    movie_id,
    rating,
    CASE
        WHEN epoch_seconds BETWEEN epoch(TIMESTAMP '0001-01-01')
            AND epoch(TIMESTAMP '9999-12-31 23:59:59')
        THEN make_timestamp(epoch_seconds * 1000000)
    END AS rated_at
FROM film_ratings
