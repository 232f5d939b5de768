SELECT
    year, total::BIGINT AS kept_words, count(*) AS distinct_words,
    count(*) FILTER (cnt = 1) AS once_words,
    sum(cnt) FILTER (rank <= 100) / total AS top_share,
    min(rank) FILTER (2 * covered >= total) AS half_words,
    -sum(cnt / total * log2(cnt / total)) AS entropy,
    if(count(*) > 1, regr_slope(ln(cnt), ln(rank)), NULL) AS zipf_slope
FROM (
    SELECT
        *, sum(cnt) OVER (PARTITION BY year) AS total,
        sum(cnt) OVER (PARTITION BY year ORDER BY rank) AS covered
    FROM yearly
)
GROUP BY year, total
