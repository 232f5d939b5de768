SELECT *, concat(rank, ':', word, ',', cnt) AS report_line FROM overall WHERE rank <= 100
