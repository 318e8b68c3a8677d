-- uses: match_sources
SELECT
    grid,
    floor(round(coalesce(wiki_value, 0), 3) / width)::BIGINT AS wiki_cell,
    floor(round(coalesce(catalog_value, 0), 3) / width)::BIGINT AS catalog_cell,
    count(*) AS films
FROM (
    SELECT 'all', box_office, revenue, 100000000 FROM match_sources
    UNION ALL
    SELECT 'under_billion', box_office, revenue, 10000000 FROM match_sources
    WHERE round(box_office, 3) < 1000000000
) AS points (grid, wiki_value, catalog_value, width)
GROUP BY ALL
