SELECT rank, word, cnt FROM overall WHERE rank <= 100
