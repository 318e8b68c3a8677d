SELECT column_name, column_no, data_type, filled_rows, total_rows - filled_rows AS null_rows
FROM (
    SELECT
        unnest(['line_pos', 'user_id', 'movie_id', 'rating', 'epoch_seconds']) AS column_name,
        unnest([0, 1, 2, 3, 4]) AS column_no,
        unnest(['bigint', 'bigint', 'bigint', 'double', 'bigint']) AS data_type,
        unnest([
            count(line_pos), count(user_id), count(movie_id), count(rating), count(epoch_seconds)
        ]) AS filled_rows,
        count(*) AS total_rows
    FROM film_ratings
)
