WITH repaired AS (
    SELECT
        if(line[11:13] IN (' b''', ' b"'), line[:11] || ' ' || line[13:], line) AS unwrapped,
        regexp_replace(unwrapped, '\\[rnt]', ' ', 'g') AS unescaped,
        regexp_replace(unescaped, '&(amp;)+', '&', 'g') AS single_ampersands,
        regexp_replace(single_ampersands, '&(quot|lt|gt|nbsp);', ' ', 'g') AS text
    FROM news_lines
),
counts AS (
    SELECT word, count(*) AS cnt
    FROM (
        SELECT unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word
        FROM repaired
    ) ANTI JOIN stop USING (word)
    GROUP BY word
)
SELECT
    row_number() OVER (ORDER BY cnt DESC, word) AS rank, word, cnt, coalesce(uses, 0) AS raw_cnt
FROM counts LEFT JOIN (SELECT word, cnt AS uses FROM overall) USING (word)
QUALIFY rank <= 100
