SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word) AS rank,
    word, count(*) AS cnt
FROM (
    SELECT
        word,
        to_timestamp((floor(epoch(arrived_at) / 21600) - unnest(range(4))) * 21600) AS window_start
    FROM kept
)
GROUP BY window_start, word
QUALIFY rank <= 10
