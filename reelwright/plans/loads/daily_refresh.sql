-- uses: build_movies
SELECT *, (SELECT count(*) FROM film_ratings WHERE movie_id = kaggle_id) AS stored_ratings
FROM build_movies
