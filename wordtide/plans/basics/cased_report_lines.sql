SELECT concat(rank, ':', word, ',', cnt) AS value
FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, word, count(*) AS cnt
    FROM cased_tokens ANTI JOIN stop USING (word) GROUP BY word
)
WHERE rank <= 100
