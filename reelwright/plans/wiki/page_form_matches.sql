-- Whether each money and duration text of the full scrape contains each monitored form.
-- uses: page_cells
SELECT
    record_pos,
    field,
    raw_text,
    form_name,
    regexp_replace(raw_text, '[\t-\r\x{85}\p{Z}]', ' ', 'g') AS spaced,
    CASE form_name
        WHEN 'worded' THEN regexp_matches(spaced, '(?i)\$ *\d+\.?\d* *[mb]illi?on')
        WHEN 'grouped' THEN regexp_matches(
            regexp_replace(spaced, '(?i)[,.]\d{3} [mb]illion', '~', 'g'), '\$ *\d{1,3}[,.]\d{3}'
        )
        WHEN 'minutes' THEN regexp_matches(spaced, '(?i)^\d* *m')
    END AS matches
FROM (
    VALUES
    ('Box office', 'worded'), ('Box office', 'grouped'),
    ('Budget', 'worded'), ('Budget', 'grouped'),
    ('Running time', 'minutes')
) AS forms (field, form_name)
LEFT JOIN (SELECT * FROM page_cells WHERE delivered_on IS NULL) USING (field)
