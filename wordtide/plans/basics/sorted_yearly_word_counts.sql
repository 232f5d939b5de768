SELECT year, word, cnt FROM yearly ORDER BY year, rank
