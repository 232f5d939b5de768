SELECT word, cnt FROM overall ORDER BY rank
