-- uses: match_sources, release_date_conflicts
SELECT
    measure,
    (year(release_date_kaggle) // 10 * 10)::INTEGER AS release_decade,
    CASE
        WHEN catalog_value IS NULL THEN 'catalog_null'
        WHEN catalog_value <> 0 THEN 'catalog'
        WHEN fallback IS NULL THEN 'no_fallback'
        WHEN fallback = 0 THEN 'both_zero'
        ELSE 'wiki'
    END AS origin,
    count(*) AS films
FROM (
    SELECT
        release_date_kaggle,
        unnest(['runtime', 'budget', 'revenue']) AS measure,
        unnest([runtime, budget_kaggle, revenue]) AS catalog_value,
        unnest([running_time, budget_wiki, box_office]) AS fallback
    FROM match_sources
    WHERE row_pos NOT IN (SELECT row_pos FROM release_date_conflicts WHERE dropped)
)
GROUP BY ALL
