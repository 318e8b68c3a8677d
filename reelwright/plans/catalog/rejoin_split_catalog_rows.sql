SELECT
    h.row_pos, t.row_pos AS rest_pos, h.adult, h.belongs_to_collection, h.budget, h.genres,
    h.homepage, h.id, h.imdb_id, h.original_language, h.original_title,
    concat_ws(chr(10), h.overview, t.adult) AS overview,
    t.belongs_to_collection AS popularity, t.budget AS poster_path,
    t.genres AS production_companies, t.homepage AS production_countries, t.id AS release_date,
    t.imdb_id AS revenue, t.original_language AS runtime, t.original_title AS spoken_languages,
    t.overview AS status, t.popularity AS tagline, t.poster_path AS title,
    t.production_companies AS video, t.production_countries AS vote_average,
    t.release_date AS vote_count
FROM (SELECT *, lead(row_pos) OVER (ORDER BY row_pos) AS next_pos FROM film_catalog) AS h
JOIN film_catalog AS t ON t.row_pos = h.next_pos
WHERE h.adult IN ('True', 'False')
    AND coalesce(t.adult, '') NOT IN ('True', 'False')
    AND coalesce(
        h.popularity, h.poster_path, h.production_companies, h.production_countries,
        h.release_date, h.revenue, h.runtime, h.spoken_languages, h.status, h.tagline, h.title,
        h.video, h.vote_average, h.vote_count,
        t.revenue, t.runtime, t.spoken_languages, t.status, t.tagline, t.title, t.video,
        t.vote_average, t.vote_count
    ) IS NULL
