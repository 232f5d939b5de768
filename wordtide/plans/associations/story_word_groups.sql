WITH RECURSIVE links AS (SELECT word, partner FROM partners WHERE 5 * shared >= either),
reached (word, source) AS (
    SELECT word, word FROM links GROUP BY word HAVING word < min(partner)
    UNION
    SELECT partner, source FROM reached JOIN links USING (word)
)
SELECT *, count(*) OVER (PARTITION BY group_word) AS group_size
FROM (SELECT word, min(source) AS group_word FROM reached GROUP BY word)
