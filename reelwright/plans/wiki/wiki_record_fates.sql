-- uses: page_facts
SELECT
    record_pos,
    imdb_id,
    CASE
        WHEN NOT has_director THEN 'no_director'
        WHEN NOT has_link THEN 'no_link'
        WHEN is_series THEN 'series'
        WHEN record_pos > min(record_pos) OVER same_id THEN 'repeat'
        ELSE 'kept'
    END AS fate,
    CASE WHEN is_film THEN min(record_pos) OVER same_id END AS kept_pos
FROM page_facts
WHERE delivered_on IS NULL
WINDOW same_id AS (PARTITION BY is_film, imdb_id)
