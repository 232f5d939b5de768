SELECT
    line_id, row_number() OVER (PARTITION BY line_id ORDER BY round(score, 6) DESC, word) AS rank,
    word, cnt, score
FROM (
    SELECT *, cnt * ln((SELECT count(DISTINCT line_id) FROM postings) / df) AS score
    FROM postings JOIN reach USING (word)
)
QUALIFY rank <= 3
