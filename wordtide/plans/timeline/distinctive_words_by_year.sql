WITH compared AS (
    SELECT
        year, word, cnt,
        (sum(cnt) OVER (PARTITION BY word) - cnt)::BIGINT AS other_cnt,
        sum(cnt) OVER (PARTITION BY year) AS total,
        sum(cnt) OVER () - total AS other_total
    FROM yearly
),
scored AS (
    SELECT
        *, (cnt + other_cnt) / (total + other_total) AS p,
        2 * cnt * ln(cnt / (total * p))
            + if(other_cnt = 0, 0, 2 * other_cnt * ln(other_cnt / (other_total * p))) AS score
    FROM compared WHERE cnt * other_total > other_cnt * total
)
SELECT
    year, row_number() OVER (PARTITION BY year ORDER BY round(score, 6) DESC, word) AS rank,
    word, cnt, other_cnt, score
FROM scored
QUALIFY rank <= 100
