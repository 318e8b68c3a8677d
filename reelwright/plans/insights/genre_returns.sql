-- uses: build_movies
SELECT
    genre,
    if(budget <= 1e7, 'low', 'high') AS budget_band,
    count(*) AS films,
    avg(popularity) AS mean_popularity,
    median(revenue / budget) FILTER (revenue > 0) AS median_multiple
FROM (
    SELECT
        *,
        unnest(list_distinct(regexp_extract_all(genres, '''name'': ''([^'']*)''', 1))) AS genre
    FROM build_movies
    WHERE budget > 0
)
GROUP BY ALL
