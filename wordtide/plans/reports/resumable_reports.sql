SELECT *, (sum(cnt) OVER (PARTITION BY scope))::BIGINT AS scope_words
FROM (
    SELECT 'all' AS scope, rank, word, cnt FROM overall
    UNION ALL
    SELECT year::VARCHAR, rank, word, cnt FROM yearly
)
QUALIFY rank <= 100
