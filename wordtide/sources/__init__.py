"""Readers for tables, text folders, stop lists, CSV exports, saved counts and reports."""
