-- uses: page_cells, alternate_title_keys
SELECT
    record_pos,
    title_key,
    shown_value AS alt_title,
    (count(*) FILTER (title_key IS NULL) OVER (PARTITION BY record_pos))::INTEGER AS other_keys
FROM page_cells
LEFT JOIN alternate_title_keys ON title_key = field
WHERE delivered_on IS NULL
QUALIFY title_key IS NOT NULL
