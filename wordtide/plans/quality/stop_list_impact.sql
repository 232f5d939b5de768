WITH owners AS (
    SELECT word, min(list_name) AS list_name
    FROM stop_words GROUP BY word HAVING count(DISTINCT list_name) = 1
),
without_list AS (
    SELECT list_name, word, count(*) AS cnt, NULL AS usual_rank
    FROM tokens JOIN owners USING (word) GROUP BY list_name, word
    UNION ALL
    SELECT
        unnest((SELECT list(DISTINCT list_name) FROM stop_words)), word, cnt,
        if(rank <= 100, rank, NULL)
    FROM overall
)
SELECT
    list_name, row_number() OVER (PARTITION BY list_name ORDER BY cnt DESC, word) AS rank,
    word, cnt, usual_rank
FROM without_list
QUALIFY rank <= 100
