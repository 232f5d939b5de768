WITH per_feed AS (
    SELECT
        word, uses,
        sum(uses) OVER (PARTITION BY word)
            * (sum(uses) OVER (PARTITION BY feed) / sum(uses) OVER ()) AS fair_uses
    FROM (SELECT coalesce(feed, 'unknown') AS feed, word, count(*) AS uses FROM kept GROUP BY ALL)
)
SELECT row_number() OVER (ORDER BY round(even_cnt, 6) DESC, word) AS rank, *
FROM (
    SELECT
        word, sum(uses)::BIGINT AS cnt, count(*) AS feed_cnt,
        sum(least(uses, fair_uses)) AS even_cnt
    FROM per_feed GROUP BY word
)
QUALIFY rank <= 100
