WITH examples AS (
    SELECT
        year, word, line_id, min(pos) AS place,
        row_number() OVER (PARTITION BY year, word ORDER BY arrived_at DESC, line_id) AS example_no
    FROM kept JOIN yearly USING (year, word)
    WHERE rank <= 100
    GROUP BY year, word, line_id, arrived_at
    QUALIFY example_no <= 3
)
SELECT DISTINCT
    examples.year, word, example_no::INTEGER AS example_no, line_id,
    coalesce(array_to_string(words[greatest(place - 5, 1):place - 1], ' '), '') AS left_text,
    coalesce(array_to_string(words[place + 1:place + 5], ' '), '') AS right_text
FROM examples JOIN all_rows USING (line_id)
