SELECT
    delivered_on,
    count(*) AS received,
    count(DISTINCT event_no) AS distinct_events,
    count(DISTINCT event_no) FILTER (
        user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR epoch_seconds IS NULL
    ) AS incomplete,
    count(DISTINCT event_no) FILTER (rating * 2 NOT IN range(1, 11)) AS off_scale,
    count(DISTINCT event_no) FILTER (epoch_seconds < epoch(delivered_on - 1)) AS late,
    count(DISTINCT event_no) FILTER (epoch_seconds >= epoch(delivered_on + 1)) AS future
FROM rating_feed
GROUP BY delivered_on
