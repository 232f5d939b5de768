WITH runs AS (
    SELECT *, count(*) OVER (PARTITION BY word, run_id) AS run_length
    FROM (
        SELECT *, day - (row_number() OVER (PARTITION BY word ORDER BY day))::INTEGER AS run_id
        FROM daily
    )
)
SELECT
    word, sum(runs.cnt)::BIGINT AS cnt, min(day) AS first_day, max(day) AS last_day,
    count(*) AS day_cnt, first(day ORDER BY runs.cnt DESC, day) AS peak_day,
    max(runs.cnt) AS peak_cnt, max(run_length) AS longest_run
FROM runs GROUP BY word
