-- uses: delivered_films
SELECT * EXCLUDE (delivered_on) FROM delivered_films WHERE delivered_on IS NULL
