SELECT
    chunk_no,
    min(line_pos) AS first_pos,
    max(line_pos) AS last_pos,
    count(*) AS source_rows,
    count(*) AS stored_rows,
    count(rating) AS stored_rated
FROM (
    SELECT *, (row_number() OVER (ORDER BY line_pos) - 1) // 1000000 AS chunk_no FROM film_ratings
)
GROUP BY chunk_no
