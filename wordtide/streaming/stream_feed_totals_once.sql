SELECT
    coalesce(feed, 'unknown') AS feed, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day,
    count(*) AS line_cnt, coalesce(sum(total), 0)::BIGINT AS kept_words
FROM (SELECT DISTINCT line_id, feed, arrived_at FROM news_lines)
LEFT JOIN (SELECT line_id, sum(cnt) AS total FROM postings GROUP BY ALL) USING (line_id)
GROUP BY ALL
