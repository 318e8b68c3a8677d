-- uses: match_sources
SELECT
    measure,
    floor(round(coalesce(wiki_value, 0), 3) / width)::BIGINT AS wiki_cell,
    floor(round(coalesce(catalog_value, 0), 3) / width)::BIGINT AS catalog_cell,
    count(*) AS films
FROM (
    SELECT 'runtime', running_time, runtime, 10 FROM match_sources
    UNION ALL
    SELECT 'budget', budget_wiki, budget_kaggle, 5000000 FROM match_sources
) AS points (measure, wiki_value, catalog_value, width)
GROUP BY ALL
