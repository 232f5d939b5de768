SELECT line_id, try_cast(regexp_extract(line, '^[0-9]{4}') AS INTEGER) AS year FROM news_lines
