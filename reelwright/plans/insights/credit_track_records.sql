-- uses: movie_versions, build_movies, unified_cells
WITH credited AS (
    SELECT DISTINCT credit, unnest(items) AS person, kaggle_id
    FROM movie_versions
    JOIN unified_cells USING (record_pos)
    JOIN (VALUES ('Director', 'director'), ('Writer(s)', 'writers'), ('Starring', 'starring'))
        AS credits (unified_key, credit) USING (unified_key)
    WHERE edition = 'old' AND delivered_on IS NULL
),
revenues AS (SELECT kaggle_id, max(revenue) AS revenue FROM build_movies GROUP BY kaggle_id),
audiences AS (
    SELECT movie_id AS kaggle_id, count(rating) AS ratings, sum(rating) AS stars
    FROM film_ratings
    WHERE user_id IS NOT NULL
    GROUP BY movie_id
)
SELECT
    credit,
    person,
    count(*) AS films,
    sum(revenue) AS total_revenue,
    coalesce(sum(ratings), 0)::BIGINT AS rating_count,
    sum(stars) / nullif(rating_count, 0) AS mean_rating
FROM credited
JOIN revenues USING (kaggle_id)
LEFT JOIN audiences USING (kaggle_id)
WHERE person <> ''
GROUP BY credit, person
