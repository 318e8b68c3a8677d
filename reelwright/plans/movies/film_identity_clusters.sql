-- uses: page_facts, clean_catalog
WITH RECURSIVE nodes AS (
    SELECT *, row_number() OVER (ORDER BY source_name, file_pos) AS node
    FROM (
        SELECT 'wiki', record_pos, imdb_id, 'url ' || url
        FROM page_facts
        WHERE delivered_on IS NULL AND is_film
        UNION ALL
        SELECT 'catalog', row_pos, if(imdb_id SIMILAR TO 'tt[0-9]{7}', imdb_id, NULL), 'id ' || id
        FROM clean_catalog
    ) AS both_sources (source_name, file_pos, title_id, own_id)
),
spokes AS (
    SELECT node, min(node) OVER (PARTITION BY identifier) AS hub
    FROM (SELECT node, unnest([title_id, own_id]) AS identifier FROM nodes)
    WHERE identifier IS NOT NULL
),
links AS (SELECT node, hub AS other FROM spokes UNION SELECT hub, node FROM spokes),
reached (node, origin) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT other, origin FROM reached JOIN links USING (node) WHERE origin < other
),
led AS (SELECT node, min(origin) AS leader FROM reached GROUP BY node)
SELECT
    m.source_name, m.file_pos, l.source_name AS leader_source, l.file_pos AS leader_pos,
    count(*) OVER (PARTITION BY leader) AS members,
    count(DISTINCT m.title_id) OVER (PARTITION BY leader) AS title_ids
FROM nodes AS m
JOIN led USING (node)
JOIN nodes AS l ON l.node = leader
