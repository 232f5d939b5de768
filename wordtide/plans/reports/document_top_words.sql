SELECT
    lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word) AS rank,
    word, count(*) AS cnt, count(DISTINCT doc_id) AS doc_cnt
FROM (
    SELECT
        doc_id, coalesce(lang, 'unknown') AS lang,
        unnest(regexp_extract_all(lower(replace(text, chr(304), 'i ')), '[a-z]+')) AS word
    FROM documents
)
GROUP BY lang, word
QUALIFY rank <= 100
