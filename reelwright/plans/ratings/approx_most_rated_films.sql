-- The sketch only picks the candidates, so the reported counts are exact.
SELECT movie_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM film_ratings
WHERE movie_id IS NOT NULL
GROUP BY movie_id
QUALIFY estimated_rows * 200 >= total_rows
