WITH timed AS (
    SELECT row_no, day, epoch_us(arrived_at) >= epoch_us(day + INTERVAL 72 HOURS) AS late
    FROM all_rows WHERE day IS NOT NULL
),
per_word AS (
    SELECT day, word, count(*) FILTER (NOT late) AS on_time, count(*) AS uses
    FROM kept JOIN timed USING (row_no, day) GROUP BY ALL
)
SELECT
    day, on_time_lines, late_lines,
    coalesce(sum(on_time), 0)::BIGINT AS on_time_words,
    coalesce(sum(uses - on_time), 0)::BIGINT AS late_words,
    first(word ORDER BY on_time DESC, word) FILTER (on_time > 0) AS on_time_top,
    first(word ORDER BY uses DESC, word) AS final_top
FROM (
    SELECT day, count(*) FILTER (NOT late) AS on_time_lines, count(*) FILTER (late) AS late_lines
    FROM timed GROUP BY day
)
LEFT JOIN per_word USING (day)
GROUP BY day, on_time_lines, late_lines
