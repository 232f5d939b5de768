SELECT year, word, cnt FROM yearly WHERE year BETWEEN 2010 AND 2014
