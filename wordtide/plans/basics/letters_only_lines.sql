SELECT line_id, regexp_replace(line, '[^A-Za-z ]', ' ', 'g') AS line FROM news_lines
