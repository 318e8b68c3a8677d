SELECT bin_no, lower_edge, upper_edge, count(rating) AS row_count
FROM (
    SELECT
        bin_no,
        round(low + (high - low) * (bin_no - 1) / 10, 12) AS lower_edge,
        round(low + (high - low) * bin_no / 10, 12) AS upper_edge
    FROM (
        SELECT
            if(min(rating) = max(rating), 0.5, 0) AS margin,
            min(rating) - margin AS low,
            max(rating) + margin AS high,
            unnest(range(1, 11))::INTEGER AS bin_no
        FROM film_ratings
        HAVING count(rating) > 0
    )
)
LEFT JOIN film_ratings
    ON (rating >= lower_edge OR bin_no = 1) AND (rating < upper_edge OR bin_no = 10)
GROUP BY ALL
