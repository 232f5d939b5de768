SELECT *, concat(rank, ':', word, ',', cnt) AS report_line
FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, word, count(*) AS cnt
    FROM cased_tokens GROUP BY word
)
WHERE rank <= 100
