-- uses: match_sources, page_cells
SELECT
    coalesce(nullif(l.shape, 'null'), 'missing') AS shape,
    languages_wiki,
    original_language,
    count(*) AS films
FROM match_sources
LEFT JOIN (SELECT * FROM page_cells WHERE delivered_on IS NULL AND field = 'Language') AS l
    USING (record_pos)
GROUP BY ALL
