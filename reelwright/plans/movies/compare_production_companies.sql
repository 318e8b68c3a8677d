-- uses: match_sources, unified_cells
SELECT
    len(wiki_names)::INTEGER AS wiki_companies,
    len(catalog_names)::INTEGER AS catalog_companies,
    len(list_intersect(wiki_names, catalog_names))::INTEGER AS shared_companies,
    count(*) AS films
FROM (
    SELECT
        list_distinct(coalesce(items, [])) AS wiki_names,
        regexp_extract_all(
            coalesce(production_companies_kaggle, ''), '''name'': (''[^'']*''|"[^"]*")', 1
        ) AS quoted,
        list_distinct([name[2:-2] FOR name IN quoted]) AS catalog_names
    FROM match_sources
    LEFT JOIN (
        SELECT * FROM unified_cells
        WHERE delivered_on IS NULL AND unified_key = 'Production Company(s)'
    ) USING (record_pos)
)
GROUP BY ALL
