-- The valid, typed rows of the catalog (null delivered_on) and of its deliveries.
-- uses: catalog_values
SELECT
    r.delivered_on, r.row_pos, t.id, imdb_id, title, original_title, tagline, overview,
    original_language, belongs_to_collection, genres, spoken_languages, production_companies,
    production_countries, homepage, poster_path, status, coalesce(video = 'True', false) AS video,
    t.budget, t.revenue, t.runtime, t.popularity, t.vote_average, t.vote_count, t.release_date
FROM (SELECT * FROM film_catalog UNION ALL BY NAME SELECT * FROM catalog_feed) AS r
JOIN (
    SELECT
        delivered_on,
        row_pos,
        max(as_integer) FILTER (column_name = 'id') AS id,
        max(as_integer) FILTER (column_name = 'budget') AS budget,
        max(as_number) FILTER (column_name = 'revenue') AS revenue,
        max(as_number) FILTER (column_name = 'runtime') AS runtime,
        max(as_number) FILTER (column_name = 'popularity') AS popularity,
        max(as_number) FILTER (column_name = 'vote_average') AS vote_average,
        max(as_integer) FILTER (column_name = 'vote_count') AS vote_count,
        max(as_date) FILTER (column_name = 'release_date') AS release_date
    FROM catalog_values
    GROUP BY delivered_on, row_pos
    HAVING NOT bool_or(fails)
) AS t ON t.row_pos = r.row_pos AND t.delivered_on IS NOT DISTINCT FROM r.delivered_on
WHERE adult = 'False'
