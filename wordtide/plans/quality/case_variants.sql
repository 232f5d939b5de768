SELECT *, word IN (FROM stop) AS is_stop
FROM (
    SELECT
        lower(spelling) AS word, sum(uses)::BIGINT AS cnt, count(*) AS spelling_cnt,
        first(spelling ORDER BY uses DESC, spelling) AS top_spelling, max(uses) AS top_cnt,
        sum(if(spelling = upper(spelling), uses, 0))::BIGINT AS upper_cnt
    FROM (SELECT word AS spelling, count(*) AS uses FROM cased_tokens GROUP BY ALL)
    GROUP BY ALL
)
WHERE spelling_cnt >= 2
