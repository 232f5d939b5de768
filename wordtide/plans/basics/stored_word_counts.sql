SELECT word, cnt FROM overall
