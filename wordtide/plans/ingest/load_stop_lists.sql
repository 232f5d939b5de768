SELECT word, count(DISTINCT file_name) AS file_cnt
FROM (
    SELECT
        file_name,
        unnest(regexp_split_to_array(regexp_replace(file_text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n'))
            AS word
    FROM stop_files WHERE file_text <> ''
)
GROUP BY word
