-- The date in every release date text.
-- uses: page_cells
SELECT
    delivered_on,
    record_pos,
    field,
    raw_text,
    regexp_extract(
        regexp_replace(raw_text, '[\t\x{0B}-\r\x{85}\p{Z}]', ' ', 'g'),
        replace(
            '(MONTH)\s([123]\d),\s(\d{4})|(\d{4}).([01]\d).([0123]\d)|(MONTH)\s(\d{4})|(\d{4})',
            'MONTH',
            'January|February|March|April|May|June|July|August|September|October|November|December'
        ),
        ['m1', 'd1', 'y1', 'y2', 'm2', 'd2', 'm3', 'y3', 'y4']
    ) AS g,
    CASE
        WHEN g['y1'] <> '' THEN 1
        WHEN g['y2'] <> '' THEN 2
        WHEN g['y3'] <> '' THEN 3
        WHEN g['y4'] <> '' THEN 4
    END AS date_form,
    CASE
        WHEN concat(g['y1'], g['y2'], g['y3'], g['y4']) = '0000' THEN NULL
        WHEN date_form = 1 THEN try_strptime(concat_ws(' ', g['y1'], g['m1'], g['d1']), '%Y %B %d')
        WHEN date_form = 2 THEN try_strptime(concat_ws(' ', g['y2'], g['m2'], g['d2']), '%Y %m %d')
        WHEN date_form = 3 THEN try_strptime(concat_ws(' ', g['y3'], g['m3']), '%Y %B')
        WHEN date_form = 4 THEN try_strptime(g['y4'], '%Y')
    END::DATE AS release_date
FROM page_cells
WHERE field = 'Release date' AND raw_text IS NOT NULL
