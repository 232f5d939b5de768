SELECT year, word, cnt FROM fixed_yearly
