SELECT
    count(rating) AS n,
    avg(rating) AS mean,
    stddev_samp(rating) AS std_dev,
    min(rating) AS lowest,
    quantile_cont(rating, 0.25) AS q25,
    quantile_cont(rating, 0.5) AS q50,
    quantile_cont(rating, 0.75) AS q75,
    max(rating) AS highest
FROM film_ratings
