SELECT
    word, row_number() OVER (PARTITION BY word ORDER BY shared / either DESC, partner) AS rank,
    partner, shared AS shared_lines, shared / either AS jaccard
FROM partners
WHERE word IN (SELECT word FROM reach WHERE df >= 10)
    AND partner IN (SELECT word FROM reach WHERE df >= 10)
QUALIFY rank <= 10
