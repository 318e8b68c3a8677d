-- The movies table before ('old') and after ('new') the daily deliveries.
-- uses: delivered_films, delivered_catalog_rows
WITH w AS (
    SELECT 'old' AS edition, * FROM delivered_films WHERE delivered_on IS NULL
    UNION ALL
    SELECT 'new', * FROM delivered_films
    QUALIFY rank() OVER (PARTITION BY imdb_id ORDER BY delivered_on DESC NULLS LAST) = 1
),
c AS (
    SELECT 'old' AS edition, * FROM delivered_catalog_rows WHERE delivered_on IS NULL
    UNION ALL
    SELECT 'new', * FROM delivered_catalog_rows
    QUALIFY rank() OVER (PARTITION BY imdb_id ORDER BY delivered_on DESC NULLS LAST) = 1
)
SELECT
    edition, record_pos, imdb_id, id AS kaggle_id, c.title, original_title, tagline,
    belongs_to_collection, url AS wikipedia_url, imdb_link,
    if(runtime = 0, running_time, runtime) AS runtime,
    if(c.budget = 0, w.budget, c.budget) AS budget,
    if(revenue = 0, box_office, revenue) AS revenue,
    c.release_date, popularity, vote_average, vote_count, genres, original_language, overview,
    spoken_languages, country, c.production_companies, production_countries, distributor,
    producers, director, starring, cinematography AS cinematograpy, editors, writers, composers,
    based_on, greatest(w.delivered_on, c.delivered_on) AS updated_on
FROM w
JOIN c USING (edition, imdb_id)
WHERE (w.release_date > DATE '1996-01-01' AND c.release_date < DATE '1965-01-01') IS NOT TRUE
