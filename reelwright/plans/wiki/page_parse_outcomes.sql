-- Whether each free text yields a value.
-- uses: page_amounts, page_dates, page_durations
SELECT delivered_on, record_pos, field, amount IS NOT NULL AS parsed FROM page_amounts
UNION ALL
SELECT delivered_on, record_pos, field, release_date IS NOT NULL FROM page_dates
UNION ALL
SELECT delivered_on, record_pos, field, running_time > 0 FROM page_durations
