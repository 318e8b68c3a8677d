-- One row per key of every page. Pages of the full scrape have a null delivered_on.
SELECT
    *,
    CASE shape
        WHEN 'string' THEN [cell ->> '$']
        WHEN 'list' THEN from_json(cell, '["VARCHAR"]')
    END AS items,
    CASE WHEN shape = 'string' THEN items[1] END AS string_value,
    CASE WHEN items IS NOT NULL THEN coalesce(array_to_string(items, '|'), '') END AS shown_value,
    CASE
        WHEN items IS NULL THEN NULL
        WHEN field = 'Budget' THEN coalesce(array_to_string(items, ' '), '')
        ELSE coalesce(array_to_string(items, ''), '')
    END AS raw_text
FROM (
    SELECT
        delivered_on,
        record_pos,
        entry.key AS field,
        coalesce(entry.value, 'null'::JSON) AS cell,
        CASE
            WHEN json_type(cell) = 'VARCHAR' THEN 'string'
            WHEN json_type(cell) = 'NULL' THEN 'null'
            WHEN json_type(cell) = 'ARRAY' AND json_type(cell, '$[*]') <@ ['VARCHAR'] THEN 'list'
            ELSE 'other'
        END AS shape
    FROM (
        SELECT
            delivered_on,
            record_pos,
            unnest(CASE
                WHEN NOT json_valid(record) THEN NULL
                WHEN json_type(record) = 'OBJECT' THEN map_entries(record::JSON::MAP(VARCHAR, JSON))
            END) AS entry
        FROM (SELECT * FROM wiki_records UNION ALL BY NAME SELECT * FROM wiki_feed)
    )
)
