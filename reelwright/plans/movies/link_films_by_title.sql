-- uses: page_facts, normalize_release_dates, clean_catalog
WITH titles AS (
    SELECT
        *,
        regexp_replace(
            translate(
                regexp_replace(title, '\([^()]*\) *$', ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^a-z0-9[:^ascii:]]', '', 'g'
        ) AS match_key
    FROM (
        SELECT record_pos, title, release_date
        FROM page_facts
        JOIN normalize_release_dates USING (record_pos)
        WHERE delivered_on IS NULL AND has_director AND NOT is_series AND imdb_id IS NULL
        UNION ALL BY NAME
        SELECT row_pos, imdb_id, title, release_date FROM clean_catalog
    )
)
SELECT
    p.record_pos, c.row_pos, c.imdb_id, p.title AS title_wiki, c.title AS title_kaggle,
    (year(p.release_date) - year(c.release_date))::INTEGER AS year_gap
FROM titles AS p
JOIN titles AS c USING (match_key)
WHERE p.record_pos IS NOT NULL AND c.row_pos IS NOT NULL AND match_key <> '' AND abs(year_gap) <= 1
