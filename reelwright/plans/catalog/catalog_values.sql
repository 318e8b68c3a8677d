-- Every value of the catalog (null delivered_on) and of its deliveries, and what it parses to.
SELECT
    *,
    trim(raw_text, ' ') AS bare,
    CASE WHEN bare SIMILAR TO '[+-]?[0-9]{1,18}' THEN try_cast(bare AS BIGINT) END AS as_integer,
    CASE
        WHEN bare SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
            AND isfinite(try_cast(bare AS DOUBLE))
        THEN try_cast(bare AS DOUBLE)
    END AS as_number,
    CASE
        WHEN bare SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND bare NOT LIKE '0000%'
        THEN try_cast(bare AS DATE)
    END AS as_date,
    CASE column_name
        WHEN 'budget' THEN as_integer IS NULL
        WHEN 'id' THEN as_integer IS NULL AND raw_text IS NOT NULL
        WHEN 'popularity' THEN as_number IS NULL AND raw_text IS NOT NULL
        WHEN 'release_date' THEN as_date IS NULL AND raw_text IS NOT NULL
        ELSE false
    END AS fails
FROM (SELECT * FROM film_catalog UNION ALL BY NAME SELECT * FROM catalog_feed)
UNPIVOT INCLUDE NULLS (raw_text FOR column_name IN (COLUMNS(* EXCLUDE (row_pos, delivered_on))))
