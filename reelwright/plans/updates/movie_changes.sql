-- uses: movie_versions
SELECT
    imdb_id,
    CASE
        WHEN old_rows = 0 THEN 'added'
        WHEN new_rows = 0 THEN 'removed'
        ELSE 'changed'
    END AS change_kind,
    old_rows, new_rows, old_revenue, new_revenue
FROM (
    SELECT
        imdb_id,
        count(*) FILTER (edition = 'old') AS old_rows,
        count(*) FILTER (edition = 'new') AS new_rows,
        max(revenue) FILTER (edition = 'old') AS old_revenue,
        max(revenue) FILTER (edition = 'new') AS new_revenue
    FROM (
        SELECT *, json_array(
            kaggle_id, title, round(runtime, 3), round(budget, 3), round(revenue, 3), release_date
        )::VARCHAR AS watched
        FROM movie_versions
    )
    GROUP BY imdb_id
    HAVING list(watched ORDER BY watched) FILTER (edition = 'old')
        IS DISTINCT FROM list(watched ORDER BY watched) FILTER (edition = 'new')
)
