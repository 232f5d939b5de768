SELECT
    grain, period_start,
    row_number() OVER (PARTITION BY grain, period_start ORDER BY count(*) DESC, word) AS rank,
    word, count(*) AS cnt
FROM (
    SELECT grain, date_trunc(grain, day)::DATE AS period_start, word
    FROM (SELECT day, word, unnest(['day', 'week', 'month', 'quarter']) AS grain FROM kept)
    WHERE day IS NOT NULL
)
GROUP BY grain, period_start, word
QUALIFY rank <= 10
