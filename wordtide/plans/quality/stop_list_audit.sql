SELECT
    list_name, word, copies, coalesce(uses, 0) AS hits,
    CASE
        WHEN NOT regexp_full_match(word, '[a-z]+') THEN 'cannot_match'
        WHEN uses IS NULL THEN 'unused'
        WHEN count(*) OVER (PARTITION BY word) > 1 THEN 'shared'
        ELSE 'active'
    END AS status
FROM (
    SELECT list_name, word, count(*) AS copies FROM stop_words WHERE word IS NOT NULL GROUP BY ALL
)
LEFT JOIN (SELECT word, count(*) AS uses FROM tokens GROUP BY ALL) USING (word)
