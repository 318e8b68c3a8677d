-- uses: match_sources
-- The extra row of nulls, which is not counted, names the columns of an empty table too.
SELECT
    column_name,
    count(*) FILTER (counted AND shown IS NULL) AS null_rows,
    count(DISTINCT [shown]) FILTER (counted) = 1 AS is_constant
FROM (
    SELECT COLUMNS(*)::VARCHAR, true AS counted FROM match_sources
    UNION ALL BY NAME
    SELECT false AS counted
)
UNPIVOT INCLUDE NULLS (shown FOR column_name IN (COLUMNS(* EXCLUDE (counted))))
GROUP BY column_name
