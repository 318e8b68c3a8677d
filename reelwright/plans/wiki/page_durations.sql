-- The minutes in every running time text.
-- uses: page_cells
SELECT
    delivered_on,
    record_pos,
    field,
    raw_text,
    regexp_extract(
        regexp_replace(raw_text, '[\t-\r\x{85}\p{Z}]', ' ', 'g'),
        '(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m',
        ['hours', 'extra', 'plain']
    ) AS g,
    coalesce(try_cast(g['hours'] AS DOUBLE), 0) AS hour_part,
    coalesce(try_cast(g['extra'] AS DOUBLE), 0) AS extra_minutes,
    coalesce(try_cast(g['plain'] AS DOUBLE), 0) AS plain_minutes,
    if(plain_minutes = 0, hour_part * 60 + extra_minutes, plain_minutes) AS running_time
FROM page_cells
WHERE field = 'Running time' AND raw_text IS NOT NULL
