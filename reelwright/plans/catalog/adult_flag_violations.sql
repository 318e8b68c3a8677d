SELECT row_pos, adult, id, imdb_id, budget, title
FROM film_catalog
WHERE coalesce(adult, '') NOT IN ('True', 'False')
