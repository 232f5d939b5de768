SELECT
    *,
    CASE
        WHEN prev_rank IS NULL THEN 'entered'
        WHEN rank IS NULL THEN 'left'
        WHEN rank < prev_rank THEN 'up'
        WHEN rank > prev_rank THEN 'down'
        ELSE 'same'
    END AS movement
FROM (
    SELECT
        year, word,
        if(yearly.rank <= 100, yearly.rank, NULL) AS rank,
        if(previous.rank <= 100, previous.rank, NULL) AS prev_rank,
        coalesce(yearly.cnt, 0) AS cnt, coalesce(previous.cnt, 0) AS prev_cnt
    FROM yearly
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM yearly) AS previous USING (year, word)
)
WHERE year BETWEEN 2009 AND 2016 AND coalesce(rank, prev_rank) IS NOT NULL
