WITH grid AS (
    SELECT term_id, unnest((
        SELECT generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH)
        FROM all_rows
    ))::DATE AS month
    FROM terms
)
SELECT term_id, month, coalesce(found, 0) AS cnt, coalesce(found * 1e6 / total, 0) AS per_million
FROM grid
LEFT JOIN (SELECT term_id, month, count(*) AS found FROM term_matches GROUP BY ALL)
    USING (term_id, month)
LEFT JOIN (SELECT month, count(*) AS total FROM tokens GROUP BY ALL) USING (month)
