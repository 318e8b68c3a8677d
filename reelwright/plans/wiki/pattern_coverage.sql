-- uses: page_form_matches
SELECT field, form_name, count(raw_text) AS cells, count(*) FILTER (matches) AS matching_cells
FROM page_form_matches
GROUP BY ALL
