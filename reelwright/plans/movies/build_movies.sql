-- uses: movie_versions
SELECT * EXCLUDE (edition, record_pos, updated_on) FROM movie_versions WHERE edition = 'old'
