-- uses: page_form_matches, page_parse_outcomes
SELECT record_pos, field, raw_text, parsed AS rescued
FROM page_form_matches
JOIN page_parse_outcomes USING (record_pos, field)
WHERE delivered_on IS NULL
GROUP BY record_pos, field, raw_text, parsed
HAVING NOT bool_or(matches)
