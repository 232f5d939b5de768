WITH phrases AS (
    SELECT a.year, 2 AS phrase_len, concat_ws(' ', a.word, b.word) AS phrase
    FROM kept AS a JOIN kept AS b ON b.row_no = a.row_no AND b.pos = a.pos + 1
    UNION ALL
    SELECT a.year, 3, concat_ws(' ', a.word, b.word, c.word)
    FROM kept AS a
    JOIN tokens AS b ON b.row_no = a.row_no AND b.pos = a.pos + 1
    JOIN kept AS c ON c.row_no = a.row_no AND c.pos = a.pos + 2
)
SELECT
    year, phrase_len,
    row_number() OVER (PARTITION BY year, phrase_len ORDER BY count(*) DESC, phrase) AS rank,
    phrase, count(*) AS cnt
FROM phrases WHERE year IS NOT NULL
GROUP BY year, phrase_len, phrase
QUALIFY rank <= 100
