-- uses: build_movies
WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM (
        SELECT DISTINCT movie_id, user_id FROM film_ratings
        WHERE rating >= 4 AND user_id IS NOT NULL
            AND movie_id IN (SELECT kaggle_id FROM build_movies)
    )
),
pairs AS (
    SELECT
        a.movie_id AS kaggle_id,
        b.movie_id AS similar_id,
        count(*) AS shared_fans,
        count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM fans AS a
    JOIN fans AS b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.audience, b.audience
)
SELECT
    kaggle_id,
    row_number() OVER (
        PARTITION BY kaggle_id ORDER BY similarity DESC, shared_fans DESC, similar_id
    ) AS place,
    similar_id, shared_fans, similarity
FROM pairs
QUALIFY place <= 10
