-- uses: catalog_values
SELECT row_pos, column_name, if(raw_text IS NULL, 'missing', 'unparsable') AS problem, raw_text
FROM catalog_values
JOIN film_catalog USING (row_pos)
WHERE delivered_on IS NULL AND adult = 'False' AND fails
