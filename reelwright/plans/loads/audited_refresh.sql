-- uses: page_cells, delivered_films, delivered_catalog_rows
WITH pages AS (
    SELECT run_no, if(json_valid(record), json_type(record) = 'OBJECT', false) AS readable
    FROM (SELECT 1 AS run_no, record FROM wiki_records UNION ALL SELECT 2, record FROM wiki_feed)
),
listed AS (SELECT 1 AS run_no, adult FROM film_catalog UNION ALL SELECT 2, adult FROM catalog_feed),
rated AS (
    SELECT 1 AS run_no, * FROM film_ratings UNION ALL BY NAME SELECT 2 AS run_no, * FROM rating_feed
),
w AS (
    SELECT if(delivered_on IS NULL, 1, 2) AS run_no, * FROM delivered_films
    QUALIFY record_pos = min(record_pos) OVER (PARTITION BY delivered_on IS NULL, imdb_id)
),
c AS (SELECT if(delivered_on IS NULL, 1, 2) AS run_no, * FROM delivered_catalog_rows),
movies AS (
    SELECT run_no, imdb_id, id AS movie_id FROM w JOIN c USING (run_no, imdb_id)
    WHERE (w.release_date > DATE '1996-01-01' AND c.release_date < DATE '1965-01-01') IS NOT TRUE
),
drift AS (
    (
        SELECT field, shape FROM page_cells WHERE delivered_on IS NOT NULL
        EXCEPT SELECT field, shape FROM page_cells WHERE delivered_on IS NULL
    )
    UNION ALL
    SELECT field, NULL FROM page_cells WHERE EXISTS (FROM wiki_feed) GROUP BY field
    HAVING count(delivered_on) = 0 AND 10 * count(*) >= (SELECT count(*) FROM wiki_records)
),
counts AS (
    SELECT
        run,
        (SELECT count(*) FROM pages WHERE run_no = run) AS pages,
        (SELECT count(*) FROM pages WHERE run_no = run AND readable) AS objects,
        (SELECT count(*) FROM w WHERE run_no = run) AS films,
        (SELECT count(DISTINCT imdb_id) FROM movies WHERE run_no = run) AS matched_films,
        (SELECT count(*) FROM listed WHERE run_no = run) AS listings,
        (SELECT count(*) FROM listed WHERE run_no = run AND adult = 'False') AS wanted,
        (SELECT count(*) FROM c WHERE run_no = run) AS typed,
        (SELECT count(*) FROM movies WHERE run_no = run) AS matched_rows,
        (SELECT count(*) FROM rated WHERE run_no = run) AS ratings,
        (
            SELECT count(user_id) FROM movies JOIN rated USING (run_no, movie_id)
            WHERE run_no = run AND rating IS NOT NULL
        ) AS counted
    FROM (VALUES (1), (2)) AS runs(run)
)
SELECT
    run AS run_no, 'wiki' AS source_name, pages AS rows_read, pages - objects AS quarantined,
    objects - films AS filtered, films - matched_films AS unmatched, matched_films AS published,
    NULL AS counted_ratings, if(run = 2, (SELECT count(*) FROM drift), NULL) AS drift_findings
FROM counts
UNION ALL
SELECT
    run, 'catalog', listings, wanted - typed, listings - wanted, typed - matched_rows,
    matched_rows, NULL, NULL
FROM counts
UNION ALL
SELECT run, 'ratings', ratings, 0, 0, 0, ratings, counted, NULL FROM counts
