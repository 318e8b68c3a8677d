-- The cleaned films of the full scrape (null delivered_on) and of each delivery on its own.
-- uses: page_facts, unified_cells, page_amounts, page_dates, page_durations
SELECT
    f.delivered_on,
    f.record_pos,
    f.imdb_id,
    max(amount) FILTER (field = 'Box office') AS box_office,
    max(amount) FILTER (field = 'Budget') AS budget,
    max(release_date) AS release_date,
    max(running_time) AS running_time,
    max(shown_value) FILTER (field = 'url') AS url,
    max(shown_value) FILTER (field = 'title') AS title,
    max(shown_value) FILTER (field = 'imdb_link') AS imdb_link,
    max(shown_value) FILTER (field = 'Language') AS languages,
    max(shown_value) FILTER (field = 'Production Company(s)') AS production_companies,
    max(shown_value) FILTER (field = 'Country') AS country,
    max(shown_value) FILTER (field = 'Distributor') AS distributor,
    max(shown_value) FILTER (field = 'Producer(s)') AS producers,
    max(shown_value) FILTER (field = 'Director') AS director,
    max(shown_value) FILTER (field = 'Starring') AS starring,
    max(shown_value) FILTER (field = 'Cinematography') AS cinematography,
    max(shown_value) FILTER (field = 'Editor(s)') AS editors,
    max(shown_value) FILTER (field = 'Writer(s)') AS writers,
    max(shown_value) FILTER (field = 'Composer(s)') AS composers,
    max(shown_value) FILTER (field = 'Based on') AS based_on
FROM (
    SELECT delivered_on, imdb_id, min(record_pos) AS record_pos
    FROM page_facts
    WHERE is_film
    GROUP BY ALL
) AS f
JOIN (
    SELECT delivered_on, record_pos, unified_key AS field, shown_value FROM unified_cells
    UNION ALL BY NAME SELECT delivered_on, record_pos, field, amount FROM page_amounts
    UNION ALL BY NAME SELECT delivered_on, record_pos, release_date FROM page_dates
    UNION ALL BY NAME SELECT delivered_on, record_pos, running_time FROM page_durations
) AS v ON v.record_pos = f.record_pos AND v.delivered_on IS NOT DISTINCT FROM f.delivered_on
GROUP BY f.delivered_on, f.record_pos, f.imdb_id
