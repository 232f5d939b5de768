"""Ingestion jobs that convert raw input into lines, words and stop lists for downstream jobs."""
