"""Vocabulary-wide jobs: full rankings, frequency profiling and misspelling detection."""
