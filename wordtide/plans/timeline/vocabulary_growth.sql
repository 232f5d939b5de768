SELECT
    *,
    (sum(kept_words) OVER (ORDER BY month))::BIGINT AS words_so_far,
    (sum(new_words) OVER (ORDER BY month))::BIGINT AS vocabulary_so_far
FROM (
    SELECT
        month, sum(cnt)::BIGINT AS kept_words, count(*) AS distinct_words,
        count(*) FILTER (month = first_month) AS new_words
    FROM monthly
    JOIN (SELECT word, min(month) AS first_month FROM monthly GROUP BY ALL) USING (word)
    GROUP BY month
)
