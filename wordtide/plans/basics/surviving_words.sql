SELECT line_id, word FROM cased_tokens ANTI JOIN stop USING (word)
