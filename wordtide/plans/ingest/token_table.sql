SELECT line_id, year, word FROM kept
