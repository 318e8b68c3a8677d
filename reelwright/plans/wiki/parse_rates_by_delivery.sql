-- uses: page_cells, page_parse_outcomes
SELECT
    delivered_on,
    field,
    count(*) AS records,
    count(*) FILTER (shape <> 'null') AS filled_cells,
    count(*) FILTER (parsed) AS parsed_cells,
    parsed_cells / nullif(filled_cells, 0) AS parse_rate
FROM (
    SELECT *, unnest(['Box office', 'Budget', 'Release date', 'Running time']) AS field
    FROM wiki_feed
)
LEFT JOIN page_cells USING (delivered_on, record_pos, field)
LEFT JOIN page_parse_outcomes USING (delivered_on, record_pos, field)
GROUP BY delivered_on, field
