SELECT word, min(arrived_at) AS first_at, list(arrived_at ORDER BY arrived_at)[5] AS alert_at
FROM (SELECT DISTINCT word, line_id, arrived_at FROM kept)
GROUP BY word
HAVING epoch_us(alert_at) - epoch_us(first_at) <= 168 * 3600000000
