SELECT word, sum(cnt)::BIGINT AS cnt
FROM (
    SELECT lower(word) AS word, cnt FROM valid_saved WHERE scope = 'all'
    UNION ALL
    SELECT word, cnt FROM overall
) ANTI JOIN stop USING (word)
GROUP BY word
