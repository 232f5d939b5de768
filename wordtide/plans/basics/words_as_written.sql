SELECT line_id, word FROM cased_tokens
