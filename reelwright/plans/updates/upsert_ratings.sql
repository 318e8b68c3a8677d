SELECT
    user_id,
    movie_id,
    rating,
    epoch_seconds,
    CASE
        WHEN line_pos IS NOT NULL THEN 'kept'
        WHEN count(line_pos) OVER (PARTITION BY user_id, movie_id) > 0 THEN 'updated'
        ELSE 'inserted'
    END AS change_kind
FROM (SELECT * FROM film_ratings UNION ALL BY NAME SELECT * FROM rating_feed)
WHERE COLUMNS(['user_id', 'movie_id', 'rating', 'epoch_seconds']) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY epoch_seconds DESC, delivered_on DESC NULLS LAST, event_no DESC, line_pos DESC
) = 1
