SELECT word, block_no, list(line_id ORDER BY line_id) AS line_ids, sum(cnt)::BIGINT AS cnt
FROM (
    SELECT *, (row_number() OVER (PARTITION BY word ORDER BY line_id) - 1) // 1000 AS block_no
    FROM postings
)
GROUP BY word, block_no
