-- uses: page_cells
SELECT
    record_pos,
    max(shown_value) FILTER (field = 'url') AS url,
    max(shown_value) FILTER (field = 'Arabic') AS shown_value
FROM page_cells
WHERE delivered_on IS NULL
GROUP BY record_pos
HAVING bool_or(field = 'Arabic' AND shape <> 'null')
