SELECT
    true AS case_sensitive, false AS skip_stop_words,
    count(*) AS input_words, count(DISTINCT word) AS distinct_words
FROM cased_tokens
UNION ALL
SELECT true, true, count(*), count(DISTINCT word) FROM cased_tokens ANTI JOIN stop USING (word)
UNION ALL
SELECT false, false, count(*), count(DISTINCT word) FROM tokens
UNION ALL
SELECT false, true, count(*), count(DISTINCT word) FROM kept
