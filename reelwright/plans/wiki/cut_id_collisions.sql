-- uses: page_facts
SELECT
    imdb_id,
    string_agg(DISTINCT full_id, '|' ORDER BY full_id) AS full_ids,
    kept_full_id,
    count(*) FILTER (full_id <> kept_full_id) AS lost_records
FROM (
    SELECT *, first_value(full_id) OVER (PARTITION BY imdb_id ORDER BY record_pos) AS kept_full_id
    FROM page_facts
    WHERE delivered_on IS NULL AND is_film
)
GROUP BY imdb_id, kept_full_id
HAVING count(DISTINCT full_id) > 1
