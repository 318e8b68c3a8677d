-- The dollars in every box office and budget text.
-- DuckDB has no lookahead. So a range's dash keeps the character after it, and a group of digits
-- that stands before " million" gets a "~" after its separator, which only the worded form accepts.
-- uses: page_cells
SELECT
    delivered_on,
    record_pos,
    field,
    raw_text,
    array_to_string(
        [regexp_replace(l, '\$.*[-—–]([^a-z]|$)', '$\1') FOR l IN string_split(raw_text, chr(10))],
        chr(10)
    ) AS upper_bound,
    regexp_replace(replace(upper_bound, '~', '?'), '[\t-\r\x{85}\p{Z}]', ' ', 'g') AS spaced,
    if(field = 'Budget', regexp_replace(spaced, '\[\d+\] *', '', 'g'), spaced) AS bare,
    regexp_extract(
        regexp_replace(bare, '(?i)([,.])(\d{3} [mb]illion)', '\1~\2', 'g'),
        '(?i)\$ *\d+(\.~?)?\d* *[mb]illi?on|\$ *\d{1,3}([,.]\d{3})+'
    ) AS written,
    try_cast(regexp_replace(written, '[^0-9.]', '', 'g') AS DOUBLE)
        * CASE WHEN written ILIKE '%m%' THEN 1e6 WHEN written ILIKE '%b%' THEN 1e9 ELSE 1 END
        AS amount
FROM page_cells
WHERE field IN ('Box office', 'Budget') AND raw_text IS NOT NULL
