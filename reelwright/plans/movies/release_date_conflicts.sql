-- uses: match_sources
SELECT
    row_pos, imdb_id, title_wiki, title_kaggle, release_date_wiki, release_date_kaggle,
    (release_date_wiki - release_date_kaggle)::INTEGER AS gap_days,
    release_date_wiki > DATE '1996-01-01' AND release_date_kaggle < DATE '1965-01-01' AS dropped
FROM match_sources
WHERE abs(gap_days) > 730
