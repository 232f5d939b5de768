WITH instants AS (
    SELECT
        term_id, arrived_at, count(DISTINCT row_no) AS mentions,
        epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER in_order) AS quiet_micros
    FROM term_matches GROUP BY term_id, arrived_at
    WINDOW in_order AS (PARTITION BY term_id ORDER BY arrived_at)
),
waves AS (
    SELECT *, count(*) FILTER (quiet_micros > 86400000000) OVER in_order AS wave
    FROM instants
    WINDOW in_order AS (PARTITION BY term_id ORDER BY arrived_at)
)
SELECT
    term_id, min(arrived_at) AS first_at, max(arrived_at) AS last_at,
    sum(mentions)::BIGINT AS line_cnt
FROM waves GROUP BY term_id, wave
