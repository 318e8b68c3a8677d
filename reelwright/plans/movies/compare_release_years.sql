-- uses: match_sources
SELECT
    year(release_date_wiki)::INTEGER AS wiki_year,
    year(release_date_kaggle)::INTEGER AS catalog_year,
    count(*) AS films,
    count(*) FILTER (release_date_wiki = release_date_kaggle) AS same_day
FROM match_sources
WHERE release_date_wiki IS NOT NULL AND release_date_kaggle IS NOT NULL
GROUP BY ALL
