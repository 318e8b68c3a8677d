-- uses: page_facts, delivered_films
SELECT p.imdb_id, record_pos, delivered_on, p.title, box_office, budget, times_seen
FROM (
    SELECT *, count(*) OVER (PARTITION BY imdb_id) AS times_seen
    FROM page_facts
    WHERE delivered_on IS NOT NULL AND is_film AND imdb_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY delivered_on, record_pos) = 1
) AS p
JOIN delivered_films USING (delivered_on, record_pos)
