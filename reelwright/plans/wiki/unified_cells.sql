-- The cells of every page under their unified keys, after lower-ranking synonyms have lost.
-- uses: page_cells
SELECT
    c.* RENAME (field AS source_key),
    target_key,
    coalesce(target_key, c.field) AS unified_key,
    (count(*) OVER rivals - 1)::INTEGER AS overwritten
FROM page_cells AS c
LEFT JOIN (
    SELECT
        target_key,
        unnest(synonyms || [target_key]) AS field,
        unnest(range(len(synonyms) + 1)) AS priority
    FROM (
        VALUES
        ('Writer(s)',
            ['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by']),
        ('Composer(s)', ['Theme music composer', 'Music by']),
        ('Production Company(s)', ['Productioncompany ', 'Productioncompanies ']),
        ('Release Date', ['Released', 'Original release']),
        ('Running Time', ['Length']),
        ('Country', ['Country of origin']),
        ('Director', ['Directed by']),
        ('Distributor', ['Distributed by']),
        ('Editor(s)', ['Edited by']),
        ('Producer(s)', ['Produced by'])
    ) AS aliases (target_key, synonyms)
) AS a ON a.field = c.field
WINDOW rivals AS (PARTITION BY delivered_on, record_pos, coalesce(target_key, c.field))
QUALIFY priority IS NOT DISTINCT FROM min(priority) OVER rivals
