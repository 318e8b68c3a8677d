SELECT row_number() OVER (ORDER BY line_pos) - 1 AS row_index, * EXCLUDE (line_pos)
FROM film_ratings
