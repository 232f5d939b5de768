-- Words one edit apart become equal when at most one letter is left out of each.
WITH RECURSIVE shortened AS (
    SELECT word, cnt, word[:place] || word[place + 2:] AS rest
    FROM (SELECT word, cnt, unnest(range(length(word) + 1)) AS place FROM overall)
    WHERE length(word) BETWEEN 5 AND 30
),
parents AS (
    SELECT a.word, a.cnt, first(b.word ORDER BY b.cnt DESC, b.word) AS parent_word
    FROM shortened AS a JOIN shortened AS b USING (rest)
    WHERE b.cnt >= 3 * a.cnt AND levenshtein(a.word, b.word) = 1
    GROUP BY a.word, a.cnt
),
chains AS (
    SELECT *, parent_word AS root_word, 1 AS hops FROM parents
    UNION ALL
    SELECT chains.word, chains.cnt, chains.parent_word, parents.parent_word, hops + 1
    FROM chains JOIN parents ON parents.word = root_word
)
SELECT
    chains.*, (overall.cnt + sum(chains.cnt) OVER (PARTITION BY root_word))::BIGINT AS merged_cnt
FROM chains JOIN overall ON overall.word = root_word
WHERE root_word NOT IN (SELECT word FROM parents)
