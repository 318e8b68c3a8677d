-- One row per page: the keys that decide whether it is a film, and its identifiers.
-- uses: page_cells
SELECT
    p.delivered_on,
    p.record_pos,
    count(*) FILTER (field IN ('Director', 'Directed by')) > 0 AS has_director,
    count(*) FILTER (field = 'imdb_link') > 0 AS has_link,
    count(*) FILTER (field = 'No. of episodes') > 0 AS is_series,
    has_director AND has_link AND NOT is_series AS is_film,
    max(string_value) FILTER (field = 'url') AS url,
    max(string_value) FILTER (field = 'title') AS title,
    max(nullif(regexp_extract(string_value, 'tt[0-9]{7,}'), ''))
        FILTER (field = 'imdb_link') AS full_id,
    left(full_id, 9) AS imdb_id
FROM (SELECT * FROM wiki_records UNION ALL BY NAME SELECT * FROM wiki_feed) AS p
LEFT JOIN page_cells AS c
    ON c.record_pos = p.record_pos AND c.delivered_on IS NOT DISTINCT FROM p.delivered_on
GROUP BY p.delivered_on, p.record_pos
