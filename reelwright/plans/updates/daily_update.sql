-- uses: upsert_movies, update_rating_counts
SELECT m.* EXCLUDE (updated_on), coalesce(COLUMNS('^rating_.*'), 0)::BIGINT AS "\0"
FROM upsert_movies AS m
LEFT JOIN (
    SELECT
        movie_id,
        sum(total) FILTER (rating = 0.5) AS rating_0_5,
        sum(total) FILTER (rating = 1.0) AS rating_1_0,
        sum(total) FILTER (rating = 1.5) AS rating_1_5,
        sum(total) FILTER (rating = 2.0) AS rating_2_0,
        sum(total) FILTER (rating = 2.5) AS rating_2_5,
        sum(total) FILTER (rating = 3.0) AS rating_3_0,
        sum(total) FILTER (rating = 3.5) AS rating_3_5,
        sum(total) FILTER (rating = 4.0) AS rating_4_0,
        sum(total) FILTER (rating = 4.5) AS rating_4_5,
        sum(total) FILTER (rating = 5.0) AS rating_5_0
    FROM update_rating_counts
    GROUP BY movie_id
) ON movie_id = kaggle_id
