SELECT first_word, second_word, cnt, log2(observed / by_chance) AS pmi
FROM (
    SELECT
        *, cnt * sum(cnt) OVER () AS observed,
        sum(cnt) OVER (PARTITION BY first_word) * sum(cnt) OVER (PARTITION BY second_word)
            AS by_chance
    FROM (
        SELECT a.word AS first_word, b.word AS second_word, count(*) AS cnt
        FROM kept AS a JOIN kept AS b ON b.row_no = a.row_no AND b.pos = a.pos + 1
        GROUP BY ALL
    )
)
WHERE cnt >= 5 AND observed >= 8 * by_chance
