WITH days AS (
    SELECT day, sum(cnt) AS total, coalesce(sum(sum(cnt)) OVER base, 0) AS base_total
    FROM daily GROUP BY day
    WINDOW base AS (ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
uses AS (
    SELECT *, coalesce(sum(cnt) OVER base, 0)::BIGINT AS base_cnt
    FROM daily
    WINDOW base AS (PARTITION BY word ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT day, word, cnt, base_cnt, (cnt / total) / ((base_cnt + 1) / (base_total + 1)) AS lift
FROM uses JOIN days USING (day)
WHERE cnt >= 3 AND cnt * (base_total + 1) >= 5 * total * (base_cnt + 1)
