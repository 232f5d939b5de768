SELECT year, word, coalesce(yearly.cnt, 0) AS old_cnt, coalesce(fixed_yearly.cnt, 0) AS new_cnt
FROM yearly FULL JOIN fixed_yearly USING (year, word)
WHERE old_cnt <> new_cnt
