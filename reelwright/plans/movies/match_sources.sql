-- uses: clean_wiki_films, clean_catalog
SELECT
    row_pos, record_pos, imdb_id, id AS kaggle_id,
    w.title AS title_wiki, c.title AS title_kaggle,
    running_time, runtime,
    w.budget AS budget_wiki, c.budget AS budget_kaggle,
    box_office, revenue,
    w.release_date AS release_date_wiki, c.release_date AS release_date_kaggle,
    languages AS languages_wiki, original_language,
    w.production_companies AS production_companies_wiki,
    c.production_companies AS production_companies_kaggle,
    video
FROM clean_wiki_films AS w
JOIN clean_catalog AS c USING (imdb_id)
