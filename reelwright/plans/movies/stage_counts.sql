-- uses: page_facts, clean_wiki_films, clean_catalog, match_sources, build_movies
SELECT 'wiki_read' AS stage, count(*) AS row_count FROM wiki_records
UNION ALL SELECT 'wiki_films', count(*) FROM page_facts WHERE delivered_on IS NULL AND is_film
UNION ALL SELECT 'wiki_unique', count(*) FROM clean_wiki_films
UNION ALL SELECT 'catalog_read', count(*) FROM film_catalog
UNION ALL SELECT 'catalog_not_adult', count(*) FROM film_catalog WHERE adult = 'False'
UNION ALL SELECT 'catalog_valid', count(*) FROM clean_catalog
UNION ALL SELECT 'matched', count(*) FROM match_sources
UNION ALL SELECT 'movies', count(*) FROM build_movies
UNION ALL SELECT 'ratings_read', count(*) FROM film_ratings
