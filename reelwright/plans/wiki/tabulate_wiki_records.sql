-- uses: page_cells
SELECT record_pos, field, shape, shown_value
FROM page_cells
WHERE delivered_on IS NULL AND shape <> 'null'
