SELECT
    feed, row_number() OVER (PARTITION BY feed ORDER BY cnt DESC, word) AS rank,
    word, cnt, cnt / sum(cnt) OVER (PARTITION BY feed) AS share
FROM (SELECT coalesce(feed, 'unknown') AS feed, word, count(*) AS cnt FROM kept GROUP BY ALL)
QUALIFY rank <= 100
