-- uses: page_amounts
SELECT record_pos, raw_text, amount AS box_office
FROM page_amounts
WHERE delivered_on IS NULL AND field = 'Box office'
