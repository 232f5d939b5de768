SELECT concat(year, word) AS count_key, year, word, cnt FROM yearly
