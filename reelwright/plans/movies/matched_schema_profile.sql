-- uses: match_sources, drop_constant_columns
SELECT
    column_name,
    column_no,
    replace(lower(column_type), 'varchar', 'string') AS data_type,
    (SELECT count(*) FROM match_sources) - null_rows AS filled_rows,
    null_rows
FROM (SELECT *, (row_number() OVER () - 1)::INTEGER AS column_no FROM (DESCRIBE match_sources))
JOIN drop_constant_columns USING (column_name)
