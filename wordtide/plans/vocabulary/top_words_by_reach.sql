SELECT
    row_number() OVER (ORDER BY count(DISTINCT line_id) DESC, word) AS rank, word,
    count(DISTINCT line_id) AS line_cnt, count(DISTINCT feed) AS feed_cnt,
    count(DISTINCT day) AS day_cnt
FROM kept
GROUP BY word
QUALIFY rank <= 100
