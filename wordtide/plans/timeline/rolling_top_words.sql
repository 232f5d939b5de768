SELECT
    day, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, word) AS rank, word, cnt, prev_cnt
FROM (
    SELECT
        used_on + age::INTEGER AS day, word,
        sum(if(age < 7, uses, 0))::BIGINT AS cnt, sum(if(age < 7, 0, uses))::BIGINT AS prev_cnt
    FROM (SELECT day AS used_on, word, cnt AS uses, unnest(range(14)) AS age FROM daily)
    GROUP BY ALL
)
WHERE cnt > 0 AND day IN (SELECT day FROM daily)
QUALIFY rank <= 10
