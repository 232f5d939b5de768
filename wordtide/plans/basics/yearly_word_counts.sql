SELECT year, word, cnt FROM yearly
