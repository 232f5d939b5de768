WITH sizes AS (
    SELECT year, count(*) AS words, sqrt(sum(cnt * cnt)) AS norm FROM yearly GROUP BY ALL
),
common AS (
    SELECT
        a.year AS earlier, b.year AS later, count(*) AS words, sum(a.cnt * b.cnt) AS dot,
        count(*) FILTER (a.rank <= 100 AND b.rank <= 100) AS leaders
    FROM yearly AS a JOIN yearly AS b USING (word)
    GROUP BY ALL
)
SELECT
    a.year AS year_a, b.year AS year_b, coalesce(common.words, 0) AS shared_words,
    shared_words / (a.words + b.words - shared_words) AS jaccard,
    coalesce(dot, 0) / (a.norm * b.norm) AS cosine, coalesce(leaders, 0) AS shared_top
FROM sizes AS a
JOIN sizes AS b ON a.year < b.year
LEFT JOIN common ON earlier = a.year AND later = b.year
