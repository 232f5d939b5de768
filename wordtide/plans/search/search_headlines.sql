WITH lengths AS (
    SELECT line_id, sum(cnt) AS len, count(*) OVER () AS n, avg(sum(cnt)) OVER () AS mean_len
    FROM postings GROUP BY line_id
),
scores AS (
    SELECT term_id, line_id, sum(
        ln(1 + (n - df + 0.5) / (df + 0.5))
        * cnt * 2.2 / (cnt + 1.2 * (0.25 + 0.75 * len::DOUBLE / mean_len))
    ) AS score
    FROM (SELECT DISTINCT term_id, unnest(term_words) AS word FROM terms)
    JOIN postings USING (word) JOIN reach USING (word) JOIN lengths USING (line_id)
    GROUP BY ALL
)
SELECT
    term_id,
    row_number() OVER (PARTITION BY term_id ORDER BY round(score, 6) DESC, line_id) AS rank,
    line_id, score
FROM scores
QUALIFY rank <= 10
