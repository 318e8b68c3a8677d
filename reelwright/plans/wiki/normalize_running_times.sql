-- uses: page_durations
SELECT record_pos, raw_text, hour_part, extra_minutes, plain_minutes, running_time
FROM page_durations
WHERE delivered_on IS NULL
