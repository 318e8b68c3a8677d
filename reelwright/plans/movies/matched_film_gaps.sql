-- uses: match_sources
SELECT row_pos, gap, imdb_id, title_wiki, title_kaggle, release_date_kaggle
FROM (
    SELECT *, 'blank_catalog_title' AS gap FROM match_sources WHERE coalesce(title_kaggle, '') = ''
    UNION ALL
    SELECT *, 'no_wiki_date' FROM match_sources WHERE release_date_wiki IS NULL
)
