SELECT scope, word, sum(cnt)::BIGINT AS cnt, count(DISTINCT shard_id) AS shard_cnt
FROM valid_saved GROUP BY scope, word
