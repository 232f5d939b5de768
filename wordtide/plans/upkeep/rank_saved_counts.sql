SELECT *, concat(rank, ':', word, ',', cnt) AS report_line
FROM (
    SELECT
        shard_id, scope,
        row_number() OVER (PARTITION BY shard_id, scope ORDER BY sum(cnt) DESC, word) AS rank,
        word, sum(cnt)::BIGINT AS cnt
    FROM valid_saved GROUP BY shard_id, scope, word
)
WHERE rank <= 100
