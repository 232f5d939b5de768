SELECT count(*) AS input_words FROM kept
