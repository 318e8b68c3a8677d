-- uses: unified_cells
SELECT record_pos, target_key, source_key, shown_value, overwritten
FROM unified_cells
WHERE delivered_on IS NULL AND target_key IS NOT NULL
