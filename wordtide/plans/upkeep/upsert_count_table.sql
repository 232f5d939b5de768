SELECT
    year, word, coalesce(saved.cnt, 0) AS old_cnt, coalesce(yearly.cnt, 0) AS added_cnt,
    old_cnt + added_cnt AS cnt
FROM (
    SELECT scope::INTEGER AS year, lower(word) AS word, sum(cnt)::BIGINT AS cnt
    FROM valid_saved WHERE scope <> 'all' GROUP BY ALL
) AS saved
FULL JOIN yearly USING (year, word)
