WITH held AS (
    SELECT line_id, word, n, df / n AS share
    FROM (SELECT *, (SELECT count(DISTINCT line_id) FROM postings) AS n FROM postings)
    JOIN reach USING (word)
    WHERE df >= 3 AND 2000 * df >= n
),
held_pairs AS (
    SELECT line_id, a.word AS low, b.word AS high, a.n, a.share AS low_share, b.share AS high_share
    FROM held AS a JOIN held AS b USING (line_id)
    WHERE a.word < b.word
    QUALIFY count(*) OVER (PARTITION BY low, high) >= greatest(3, a.n / 2000)
)
SELECT
    concat_ws(' ', low, high) AS word_set, 2 AS set_size, count(*) AS line_cnt,
    count(*) / first(n * low_share * high_share) AS lift
FROM held_pairs GROUP BY low, high
UNION ALL
SELECT
    concat_ws(' ', low, a.high, b.high), 3, count(*),
    count(*) / first(a.n * a.low_share * a.high_share * b.high_share)
FROM held_pairs AS a JOIN held_pairs AS b USING (line_id, low)
WHERE a.high < b.high
GROUP BY low, a.high, b.high
HAVING count(*) >= 3 AND 2000 * count(*) >= first(a.n)
