SELECT
    line_id,
    regexp_replace(line, '[^A-Za-z ]', ' ', 'g') AS cleaned,
    regexp_replace(all_rows.folded, '[^A-Za-z ]', ' ', 'g') AS folded
FROM all_rows
