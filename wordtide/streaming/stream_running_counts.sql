SELECT word, count(*) AS cnt, max(arrived_at) AS last_arrived_at FROM kept GROUP BY word
