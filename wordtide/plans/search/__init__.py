"""Headline indexing and search jobs. Rows with the same ``line_id`` are treated as one line."""
