WITH last_run AS (
    SELECT
        year, word, row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, word) AS old_rank
    FROM kept WHERE arrived_at < TIMESTAMPTZ '2016-01-01 00:00:00+00'
    GROUP BY year, word
    QUALIFY old_rank <= 100
)
SELECT year, rank, word, cnt, old_rank
FROM yearly LEFT JOIN last_run USING (year, word)
WHERE rank <= 100
    AND year IN (SELECT year FROM kept WHERE arrived_at >= TIMESTAMPTZ '2016-01-01 00:00:00+00')
