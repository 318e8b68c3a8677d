SELECT
    movie_id,
    (sum(users) FILTER (rating = 0.5))::BIGINT AS rating_0_5,
    (sum(users) FILTER (rating = 1.0))::BIGINT AS rating_1_0,
    (sum(users) FILTER (rating = 1.5))::BIGINT AS rating_1_5,
    (sum(users) FILTER (rating = 2.0))::BIGINT AS rating_2_0,
    (sum(users) FILTER (rating = 2.5))::BIGINT AS rating_2_5,
    (sum(users) FILTER (rating = 3.0))::BIGINT AS rating_3_0,
    (sum(users) FILTER (rating = 3.5))::BIGINT AS rating_3_5,
    (sum(users) FILTER (rating = 4.0))::BIGINT AS rating_4_0,
    (sum(users) FILTER (rating = 4.5))::BIGINT AS rating_4_5,
    (sum(users) FILTER (rating = 5.0))::BIGINT AS rating_5_0,
    (sum(users) FILTER (rating * 2 NOT IN range(1, 11)))::BIGINT AS other_ratings
FROM (SELECT movie_id, rating, count(user_id) AS users FROM film_ratings GROUP BY ALL)
WHERE movie_id IS NOT NULL AND rating IS NOT NULL
GROUP BY movie_id
