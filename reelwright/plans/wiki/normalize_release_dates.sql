-- uses: page_dates
SELECT record_pos, raw_text, date_form, release_date FROM page_dates WHERE delivered_on IS NULL
