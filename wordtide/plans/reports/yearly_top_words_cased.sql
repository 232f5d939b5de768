SELECT
    year, row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, word) AS rank,
    word, count(*) AS cnt
FROM cased_tokens ANTI JOIN stop USING (word)
WHERE year IS NOT NULL
GROUP BY year, word
QUALIFY rank <= 100
