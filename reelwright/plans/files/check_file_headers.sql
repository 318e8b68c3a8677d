WITH headers AS (
    SELECT
        file_id,
        kind,
        string_split(regexp_replace(split_part(file_text, chr(10), 1), '\r$', ''), ',') AS found,
        if(
            kind = 'ratings',
            ['userId', 'movieId', 'rating', 'timestamp'],
            (SELECT list(column_name) FROM (DESCRIBE film_catalog) WHERE column_name <> 'row_pos')
        ) AS expected
    FROM source_files
    WHERE kind IN ('catalog', 'ratings')
)
SELECT file_id, 'no_header' AS problem, NULL::VARCHAR AS column_name, kind
FROM headers WHERE found = ['']
UNION
SELECT file_id, 'missing', unnest([n FOR n IN expected IF NOT list_contains(found, n)]), kind
FROM headers WHERE found <> ['']
UNION
SELECT file_id, 'unexpected', unnest([n FOR n IN found IF NOT list_contains(expected, n)]), kind
FROM headers WHERE found <> ['']
