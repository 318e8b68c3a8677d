-- uses: page_facts
SELECT
    title,
    count(*) AS records,
    count(DISTINCT url) AS urls,
    rank() OVER (ORDER BY count(*) DESC) AS frequency_rank
FROM page_facts
WHERE delivered_on IS NULL AND title IS NOT NULL
GROUP BY title
