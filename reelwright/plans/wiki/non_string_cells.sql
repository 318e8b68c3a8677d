-- uses: page_cells
SELECT
    record_pos,
    field,
    CASE
        WHEN shape = 'list' THEN 'list'
        WHEN json_type(cell) = 'ARRAY' THEN 'mixed_list'
        WHEN json_type(cell) IN ('OBJECT', 'BOOLEAN') THEN lower(json_type(cell))
        ELSE 'number'
    END AS json_kind,
    CASE WHEN json_type(cell) = 'ARRAY' THEN json_array_length(cell)::INTEGER END AS item_count,
    raw_text AS flat_text
FROM page_cells
WHERE delivered_on IS NULL
    AND field IN ('Box office', 'Budget', 'Release date', 'Running time')
    AND shape IN ('list', 'other')
