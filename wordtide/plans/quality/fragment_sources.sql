WITH chunks AS (
    SELECT trim(unnest(string_split(folded, ' ')), '.,:;!?''"()') AS chunk FROM all_rows
),
sources AS (
    SELECT word, chunk, count(*) AS uses
    FROM (SELECT chunk, unnest(regexp_extract_all(chunk, '[a-z]+')) AS word FROM chunks)
    GROUP BY ALL
)
SELECT
    word, sum(uses)::BIGINT AS cnt,
    (sum(uses) FILTER (word <> chunk))::BIGINT AS fragment_cnt,
    first(chunk ORDER BY uses DESC, chunk) FILTER (word <> chunk) AS top_source,
    max(uses) FILTER (word <> chunk) AS source_cnt
FROM sources
GROUP BY word
HAVING cnt >= 3 AND 2 * fragment_cnt > cnt
