-- uses: delivered_catalog_rows
SELECT
    id, row_pos, delivered_on, imdb_id, title, budget, revenue, runtime, popularity, vote_count,
    release_date
FROM delivered_catalog_rows
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_on DESC NULLS LAST, row_pos DESC) = 1
