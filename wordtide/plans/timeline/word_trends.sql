WITH months AS (
    SELECT month, datediff('month', min(month) OVER (), month) AS x, sum(cnt) AS total
    FROM monthly GROUP BY month
),
grid AS (
    SELECT word, sum(cnt)::BIGINT AS uses, unnest((SELECT list(month) FROM months)) AS month
    FROM monthly GROUP BY word HAVING uses >= 20
),
rates AS (
    SELECT word, uses, x, coalesce(cnt, 0) * 1e6 / total AS rate
    FROM grid JOIN months USING (month) LEFT JOIN monthly USING (month, word)
)
SELECT
    word, uses AS cnt, avg(rate) AS mean_rate, regr_slope(rate, x) AS slope,
    regr_intercept(rate, x) + slope * (max(x) + 1) AS next_rate
FROM rates GROUP BY word, uses HAVING count(*) >= 2
