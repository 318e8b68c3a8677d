-- uses: catalog_values
SELECT
    column_name,
    count(raw_text) AS filled_rows,
    count(row_pos) - filled_rows AS null_rows,
    count(*) FILTER (raw_text IN ('True', 'False')) AS flag_rows,
    count(as_integer) AS integer_rows,
    count(as_number) AS number_rows,
    CASE filled_rows
        WHEN 0 THEN 'empty'
        WHEN flag_rows THEN 'boolean'
        WHEN integer_rows THEN 'integer'
        WHEN number_rows THEN 'number'
        ELSE 'text'
    END AS inferred_type
FROM (SELECT column_name FROM (DESCRIBE film_catalog) WHERE column_name <> 'row_pos')
LEFT JOIN (SELECT * FROM catalog_values WHERE delivered_on IS NULL) USING (column_name)
GROUP BY column_name
