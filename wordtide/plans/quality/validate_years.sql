WITH checked AS (
    SELECT DISTINCT line_id, line, try_cast(regexp_extract(line, '^[0-9]{4}') AS INTEGER) AS year
    FROM news_lines
)
SELECT
    line_id, year,
    CASE
        WHEN line IS NULL OR length(line) < 4 THEN 'too_short'
        WHEN year IS NULL THEN 'not_a_year'
        WHEN year NOT BETWEEN 2008 AND 2016 THEN 'out_of_range'
        ELSE 'ok'
    END AS status,
    coalesce(total, 0)::BIGINT AS kept_words,
    status <> 'ok' AND kept_words > 0 AS fails_strict
FROM checked
LEFT JOIN (SELECT line_id, sum(cnt) AS total FROM postings GROUP BY ALL) USING (line_id)
