-- uses: page_cells
SELECT
    json(cell)::VARCHAR AS json_value,
    count(*) AS row_count,
    rank() OVER (ORDER BY count(*) DESC) AS frequency_rank
FROM page_cells
WHERE delivered_on IS NULL AND field = 'McCune–Reischauer'
GROUP BY 1
