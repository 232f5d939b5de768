SELECT *, concat(rank, ':', word, ',', cnt) AS report_line FROM yearly WHERE rank <= 100
