-- uses: page_cells
WITH known AS (SELECT * FROM page_cells WHERE delivered_on IS NULL),
seen AS (SELECT * FROM page_cells WHERE delivered_on IS NOT NULL),
expected AS (
    SELECT field FROM known GROUP BY field
    HAVING 10 * count(*) >= (SELECT count(*) FROM wiki_records)
)
SELECT
    delivered_on,
    if(field IN (SELECT field FROM known), 'new_shape', 'new_key') AS problem,
    field,
    shape,
    count(*) AS records
FROM seen
ANTI JOIN known USING (field, shape)
GROUP BY delivered_on, field, shape
UNION ALL
SELECT delivered_on, 'missing_key', field, NULL, 0
FROM (
    SELECT delivered_on, unnest((SELECT list(field) FROM expected)) AS field
    FROM (SELECT DISTINCT delivered_on FROM wiki_feed)
)
ANTI JOIN seen USING (delivered_on, field)
