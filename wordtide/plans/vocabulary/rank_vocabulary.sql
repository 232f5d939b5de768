SELECT *, sum(cnt) OVER (ORDER BY rank) / sum(cnt) OVER () AS coverage FROM overall
