-- uses: movie_versions
SELECT * EXCLUDE (edition, record_pos) FROM movie_versions WHERE edition = 'new'
