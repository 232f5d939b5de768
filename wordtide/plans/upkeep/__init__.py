"""Jobs that save, merge and incrementally update count tables to avoid reprocessing text."""
