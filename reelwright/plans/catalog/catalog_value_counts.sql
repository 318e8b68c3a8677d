-- uses: catalog_values
SELECT
    column_name,
    raw_text,
    count(*) AS row_count,
    rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS frequency_rank
FROM catalog_values
JOIN film_catalog USING (row_pos)
WHERE delivered_on IS NULL
    AND (column_name = 'adult' OR column_name IN ('video', 'original_language') AND adult = 'False')
GROUP BY column_name, raw_text
