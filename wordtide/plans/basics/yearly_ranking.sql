SELECT year, rank, word, cnt FROM yearly WHERE rank <= 100
